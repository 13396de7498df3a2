"""Building blocks shared by the listing operators.

* ``input_fingerprint`` tells whether delivered files are the same as before.
* ``stage`` and ``store`` write a table and read it back.
* ``assign_surrogate_keys`` numbers rows 1..n without a single-task window.
* ``number_stored_rows`` numbers rows by their place in the files that hold them.
* ``range_starts`` adds up counts in order without a task per group.
* ``expand_counts`` turns (row, count) pairs back into rows without letting
  one large count land in one task.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.session import new_work_dir

EARLIER = (Window.unboundedPreceding, -1)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``store`` in a fresh folder under the shared checkpoint root.

    Columnar Parquet is cheaper to write and to re-read with pushed-down
    filters than an RDD checkpoint."""
    return store(df, f"{new_work_dir(spark, purpose)}/data")


def _file_state(df: DataFrame) -> tuple | None:
    """(path, size, modification time) of every input file, or None when the
    plan does not read files only."""
    paths = df.inputFiles()
    if not paths:
        return None
    jvm = df.sparkSession.sparkContext._jvm
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    state = []
    for p in sorted(paths):
        path = jvm.org.apache.hadoop.fs.Path(p)
        status = path.getFileSystem(conf).getFileStatus(path)
        state.append((p, status.getLen(), status.getModificationTime()))
    return tuple(state)


def input_fingerprint(df: DataFrame) -> str | None:
    """A SHA-256 over the paths, sizes and modification times of the files a
    plan reads, or None when it reads no files.  Equal fingerprints mean the
    same delivered files, unchanged."""
    state = _file_state(df)
    if state is None:
        return None
    return hashlib.sha256(repr(state).encode("utf-8")).hexdigest()


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return min(max(4 * partitions, 64), 1 << 16)


def assign_surrogate_keys(df: DataFrame, order_cols: list[str], id_col: str,
                          start: int | DataFrame = 1, buckets: int | None = None) -> DataFrame:
    """Add ``id_col`` holding distinct integers ``start .. start + n - 1``.

    ``start`` is a number or a one-row DataFrame with a ``_start`` column
    (for example one more than the largest id already stored).

    Rows are spread over hash buckets of ``order_cols``; a small table of
    per-bucket counts (at most ``buckets`` rows, so safe to broadcast) gives
    each bucket its first id, and rows are numbered within their bucket in
    ``order_cols`` order.  The ids depend only on the data, not on how it is
    partitioned, so recomputing a lost partition reproduces them.  For a
    balanced spread ``order_cols`` should be distinct per row.
    """
    n_buckets = _bucket_count(df, buckets)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(n_buckets))
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    if isinstance(start, DataFrame):
        offsets = offsets.crossJoin(start.select(F.col("_start").cast("long")))
        start_col = F.col("_start")
    else:
        start_col = F.lit(start)
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return (
        tagged.join(F.broadcast(offsets), "_bucket")
        .withColumn(
            id_col,
            (start_col.cast("long") + F.col("_offset") + F.row_number().over(within) - 1),
        )
        .drop("_bucket", "_offset", "_start")
    )


def number_stored_rows(stored: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Add ``id_col`` holding distinct integers ``start .. start + n - 1``.

    ``stored`` must be Parquet files as they were read, without any step after
    it.  A row's id is its position in its file plus the rows of the files
    before, so nothing is shuffled or sorted, equal rows cost nothing extra,
    and every later read gives the same ids.  One row per file is broadcast.
    """
    file = F.col("_metadata.file_path").alias("_file")
    sizes = stored.groupBy(file).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file").rowsBetween(*EARLIER))
    firsts = sizes.select("_file", (F.coalesce(before, F.lit(0)) + start).alias("_first"))
    placed = stored.select("*", file, F.col("_metadata.row_index").alias("_row"))
    return (
        placed.join(F.broadcast(firsts), "_file")
        .withColumn(id_col, F.col("_first") + F.col("_row"))
        .drop("_file", "_first", "_row")
    )


def range_starts(df: DataFrame, group: list[str], order: str, count_col: str, start_col: str) -> DataFrame:
    """Add ``start_col``: the sum of ``count_col`` over the rows before, in ``order`` within ``group``.

    Rows are cut into ranges of (group, order), each a task of its own, and
    stored with their range; sums per range give every range its first value.
    So a group may hold most rows.  Rows must differ in (group, order).
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = stage(spark, df.repartitionByRange(parts, *group, order).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy("_range", *group).agg(F.sum(count_col).alias("_sum"))
    earlier = F.sum("_sum").over(Window.partitionBy(*group).orderBy("_range").rowsBetween(*EARLIER))
    firsts = sums.select("_range", *group, F.coalesce(earlier, F.lit(0)).alias("_first"))
    within = F.sum(count_col).over(Window.partitionBy("_range", *group).orderBy(order).rowsBetween(*EARLIER))
    return (
        ranged.withColumn(start_col, F.coalesce(within, F.lit(0)))
        .join(firsts, ["_range", *group])
        .withColumn(start_col, F.col(start_col) + F.col("_first"))
        .drop("_range", "_first")
    )


def expand_counts(df: DataFrame, count_col: str, order: list[str], chunk_rows: int = 100) -> DataFrame:
    """Repeat every row ``count_col`` times, sorted by ``order``, without the count column.

    Counts are cut into chunks of at most ``chunk_rows``.  The chunks are
    sorted, then expanded where they are, so one very large count becomes many
    tasks instead of one, and the copies themselves are never shuffled.
    """
    last = F.floor((F.col(count_col) - 1) / chunk_rows).cast("long")
    chunks = df.filter(F.col(count_col) > 0).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    size = F.least(F.lit(chunk_rows), F.col(count_col) - F.col("_chunk") * chunk_rows).cast("int")
    return (
        chunks.orderBy(*order, "_chunk")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), size)))
        .drop("_chunk", "_copy", count_col)
    )
