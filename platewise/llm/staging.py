"""Writing an intermediate table to the shared checkpoint folder, and joining few rows to many."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.session import new_work_dir

# Hash buckets of the filter that keeps unmatched documents out of a shuffle;
# the broadcast table never has more rows than this.
FILTER_BUCKETS = 1 << 18


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    A lost executor then costs a re-read, not a re-run of what came before.
    """
    path = new_work_dir(df.sparkSession, purpose) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_tag(text) -> F.Column:
    """15 bits of a text's hash: tells rows apart that share a document id."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(1 << 15)).cast("int")


def text_node(*columns: str) -> F.Column:
    """A number for a row whose id is not its own: a hash of ``columns``, from 2**62 up."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 2) + F.lit(1 << 62)


def shared_ids(df: DataFrame, key: str) -> DataFrame:
    """The ids that several rows of ``df`` have."""
    return staged(df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(
        F.col(key).isNotNull() & (F.col("n") > 1)).select(key), "shared-ids")


def _bucket(column) -> F.Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BUCKETS)).cast("int")


def id_buckets(ids: DataFrame, key: str) -> DataFrame:
    """The hash buckets that hold ids of ``ids``: at most FILTER_BUCKETS rows."""
    return ids.select(_bucket(F.col(key)).alias("_bucket")).distinct()


def in_buckets(df: DataFrame, key: str, buckets: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose id falls in one of ``buckets`` (``left_anti``: in none).

    A filter before a join on ``key``: rows that cannot match are dropped (or
    set aside) without a shuffle.  It never drops a row that matches.
    """
    return (
        df.withColumn("_bucket", _bucket(F.col(key)))
        .join(F.broadcast(buckets), "_bucket", how)
        .drop("_bucket")
    )


def without_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``df`` without the rows whose id is in ``ids``; only possible matches are shuffled."""
    buckets = id_buckets(ids, key)
    return in_buckets(df, key, buckets, "left_anti").unionByName(
        in_buckets(df, key, buckets).join(ids.select(key), key, "left_anti"))


def with_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` joined with those of ``ids``; only possible matches are shuffled."""
    return in_buckets(df, key, id_buckets(ids, key)).join(ids, key)
