"""CSV and lake files for listing tables.

Raw listing exports are header CSV files whose quoted fields may hold commas,
doubled quotes and line breaks.  Spark reads such a file in one task, so the
records of large files are first cut out by many tasks.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.schemas import RAW_SCHEMA
from platewise.sources.csv_records import csv_records

# Whole-field texts that mean "missing" in listing exports.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "-nan", "<NA>", "#N/A",
]

_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Larger files are read by many tasks.
WHOLE_FILE_BYTES = 64 << 20


def _files_by_header(spark: SparkSession, path: str) -> list[tuple[bool, list[str]]]:
    """Paths of the CSV files at ``path``, grouped by their header line and by
    whether many tasks read them; those whose lines end in a lone CR stay whole."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_size").alias("size"), "value", F.monotonically_increasing_id().alias("line"),
    ).filter("start = 0")
    tops = lines.groupBy("file", "size").agg(F.min_by("value", "line").alias("top"))
    headers = tops.select(
        "file", F.substring_index("top", "\r", 1).alias("header"),
        ((F.col("size") > WHOLE_FILE_BYTES)
         & ~F.instr("top", "\r").between(F.lit(1), F.length("top") - 1)).alias("in_parts"))
    groups = headers.groupBy("header", "in_parts").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [(row.in_parts, [unquote(f) for f in row.files]) for row in groups.orderBy("header", "in_parts").collect()]


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Header CSV files as ``schema``: columns bound by header name, missing
    tokens made null, every other text kept exactly, values cast leniently.

    Files may order their columns differently or lack some; files with the
    same header line are read together.
    """
    groups = _files_by_header(spark, path)
    if not groups or (len(groups) == 1 and not groups[0][0]):
        return _typed(_read_whole(spark, path), schema)
    return reduce(DataFrame.unionByName, [
        _typed((_read_in_parts if in_parts else _read_whole)(spark, files), schema) for in_parts, files in groups])


def _read_whole(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """CSV files that share one header line as text columns, each file read by one task."""
    return spark.read.options(**_CSV_OPTIONS, inferSchema="false").csv(path)


def _read_in_parts(spark: SparkSession, files: list[str]) -> DataFrame:
    """The same columns and rows, each file read by many tasks."""
    names = _read_whole(spark, files[:1]).columns
    fields = ", ".join(f"c{i} string" for i in range(len(names)))
    options = _CSV_OPTIONS | {"header": "false", "lineSep": "\n"}
    parsed = csv_records(spark, files).select(F.from_csv("record", fields, options).alias("r"))
    return parsed.select(*[F.col(f"r.c{i}").alias(name) for i, name in enumerate(names)])


def _typed(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns as ``schema``, bound by name."""
    present = set(text.columns)
    columns = []
    for field in schema.fields:
        if field.name in present:
            value = F.col(f"`{field.name}`")
            value = F.when(~value.isin(MISSING_TOKENS), value)
            if not isinstance(field.dataType, T.StringType):
                value = value.try_cast(field.dataType)
        else:
            value = F.lit(None).cast(field.dataType)
        columns.append(value.alias(field.name))
    return text.select(*columns)


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw listing CSV files as the 17 raw columns (votes as an integer)."""
    return read_csv_table(spark, path, RAW_SCHEMA)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV data set, replacing an earlier one at ``path``.

    Text keeps commas, quotes, line breaks and surrounding spaces; nulls are
    written as empty unquoted fields.
    """
    (
        df.write.mode("overwrite")
        .options(**{k: v for k, v in _CSV_OPTIONS.items() if k != "multiLine"})
        .option("nullValue", "")
        .csv(path)
    )


def publish(df: DataFrame, uri: str, fmt: str = "parquet") -> None:
    """Place a table at a lake location (any Hadoop file system URI)."""
    df.write.mode("overwrite").format(fmt).save(uri)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000) -> None:
    """Append a table to a database table over JDBC in batches of ``batch_size``."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None) -> DataFrame:
    """A database table, or a query's result (text starting with SELECT)."""
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if table_or_query.lstrip().lower().startswith("select"):
        return reader.option("query", table_or_query).load()
    return reader.option("dbtable", table_or_query).load()
