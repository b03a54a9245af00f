"""Structured Streaming jobs: landing-directory ingest and live sales aggregates.

Every query runs with a durable checkpoint, so a restart reads no file twice
and misses none. Runs use the ``availableNow`` trigger (process what has
arrived, then stop); a long-running deployment passes a processing-time
trigger instead. No watermark is used anywhere: files arrive in any order and
weeks late, and a watermark would drop valid lines.
"""
