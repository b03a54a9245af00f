"""Preparing text corpora for language-model training.

Each module holds one operator over a documents table (``doc_id``, ``text`` and
any other columns) and the report that applies it to ``<data_dir>/documents.parquet``.
"""
