"""Stored tables of a data directory.

A data directory holds one Parquet table per name (``<dir>/<name>.parquet``):
``pos_lines`` (sales lines already loaded), ``landing_files`` (file versions
waiting in the landing directory), ``shops`` and ``products``. Reads are lazy;
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def pos_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_lines")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shops")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")
