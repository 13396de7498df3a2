"""Reading the delivered tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.schemas import RAW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One delivered table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_listings(spark: SparkSession, data_dir: str, name: str = "listings_raw") -> DataFrame:
    """A raw listings delivery with its 17 columns in delivery order."""
    return read_table(spark, data_dir, name).select(*RAW_COLUMNS)


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_lookup").select("location", "zone")


def read_cluster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cluster_names").select("cluster", "cluster_name")
