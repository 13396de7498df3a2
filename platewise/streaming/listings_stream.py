"""Cleaning and reporting on listing files as they land in a folder.

Raw listing files are read with Structured Streaming.  Repeated rows are
recognised across micro-batches by a SHA-256 digest of all 17 parsed columns.
The digests lie in a Parquet table beside the checkpoint, one folder per
micro-batch, so the queries keep no state that grows with the rows they have
seen.  Every query keeps a checkpoint, so a restart after a stop neither loses
nor repeats rows:

* a replayed micro-batch is compared with earlier ones only, and overwrites
  its own folders of digests and of cleaned rows;
* running aggregates read the cleaned table as it grows, hold one row per
  group, and overwrite their table, which a replayed batch simply rewrites;
* warehouse appends tag their commit with the checkpoint and micro-batch id,
  and a micro-batch the warehouse has already committed is skipped.

Each function runs its query until every available file is processed
(``availableNow``) and returns the resulting table.  With a continuous
trigger the same queries keep the tables current.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.numeric import rounded_avg
from platewise.operators import clean, star
from platewise.operators.clean import parse_listing_values, text_digest
from platewise.operators.common import store
from platewise.plans import jobs
from platewise.schemas import CLEANED_SCHEMA, DROPPED_TEXT_COLUMNS, RAW_SCHEMA
from platewise.session import new_work_dir
from platewise.sources.storage import Storage, passing_folder
from platewise.sources.tables import read_zone_lookup, table_path
from platewise.sources.warehouse import Warehouse

ROW_DIGEST = "_row_digest"
# Partition column of tables that micro-batches write.
BATCH = "batch"


def raw_listing_stream(spark: SparkSession, source: str, base_path: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw listing Parquet files under ``source`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def cleaned_stream(spark: SparkSession, cleaned_dir: str) -> DataFrame:
    """The rows of a table that ``run_cleaning`` keeps, as a stream."""
    return spark.readStream.schema(CLEANED_SCHEMA).parquet(cleaned_dir)


def digested_rows(batch: DataFrame) -> DataFrame:
    """Parsed rows of a micro-batch, equal ones once, with the digest of all their columns in place of the long texts."""
    parsed = parse_listing_values(batch)
    kept = [c for c in parsed.columns if c not in DROPPED_TEXT_COLUMNS]
    return parsed.select(*kept, text_digest(parsed.columns).alias(ROW_DIGEST)).dropDuplicates([ROW_DIGEST])


def without_earlier(rows: DataFrame, batch_id: int, seen_dir: str) -> DataFrame:
    """Digested rows of a micro-batch that no earlier one brought.

    Earlier digests are first narrowed to those that the batch holds, so that
    the batch's side is the one to be broadcast or shuffled.  ``rows`` is read
    twice and should be stored.
    """
    spark = rows.sparkSession
    if not any(name.startswith(f"{BATCH}=") for name in Storage(spark, seen_dir).names("")):
        return rows
    earlier = spark.read.schema(f"{ROW_DIGEST} binary, {BATCH} long").parquet(seen_dir).filter(F.col(BATCH) < batch_id)
    again = earlier.select(ROW_DIGEST).join(rows.select(ROW_DIGEST), ROW_DIGEST, "left_semi")
    return rows.join(again, ROW_DIGEST, "left_anti")


def unseen_rows(batch: DataFrame, batch_id: int, seen_dir: str) -> DataFrame:
    """Parsed rows of a micro-batch that neither it nor an earlier one brought before."""
    return without_earlier(digested_rows(batch), batch_id, seen_dir)


def _run_new_rows(spark: SparkSession, raw: DataFrame, zone_lookup: DataFrame, checkpoint_dir: str,
                  handle: Callable[[DataFrame, int], None]) -> None:
    """Hand the cleaned new rows of every micro-batch to ``handle``, with its number."""
    seen_dir = f"{checkpoint_dir.rstrip('/')}-seen"

    def load(batch: DataFrame, batch_id: int) -> None:
        with passing_folder(spark, "stream-batch") as folder:
            # The long texts are read and digested once; later steps read what is stored without them.
            arrived = store(digested_rows(batch), f"{folder}/arrived")
            rows = store(without_earlier(arrived, batch_id, seen_dir), f"{folder}/new")
            rows.select(ROW_DIGEST).write.mode("overwrite").parquet(f"{seen_dir}/{BATCH}={batch_id}")
            handle(clean.finish_cleaning(rows, zone_lookup), batch_id)

    _run(raw.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_cleaning(spark: SparkSession, raw: DataFrame, zone_lookup: DataFrame,
                 output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Add cleaned rows to the Parquet table at ``output_dir``, partitioned by micro-batch; return its rows."""

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{output_dir}/{BATCH}={batch_id}")

    _run_new_rows(spark, raw, zone_lookup, checkpoint_dir, write)
    return spark.read.schema(CLEANED_SCHEMA).parquet(output_dir).select(*CLEANED_SCHEMA.names)


def run_complete_aggregate(spark: SparkSession, aggregate: DataFrame, output_dir: str,
                           checkpoint_dir: str) -> DataFrame:
    """Keep the full result of a streaming aggregate at ``output_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    query = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(output_dir)


def run_star_append(spark: SparkSession, raw: DataFrame, zone_lookup: DataFrame,
                    warehouse_dir: str, checkpoint_dir: str) -> DataFrame:
    """Load every micro-batch into the warehouse with the append rules."""

    def load(rows: DataFrame, batch_id: int) -> None:
        with passing_folder(spark, "stream-cleaned") as folder:
            jobs.append_cleaned(spark, store(rows, folder), warehouse_dir, source=f"{checkpoint_dir}#{batch_id}")

    _run_new_rows(spark, raw, zone_lookup, checkpoint_dir, load)
    return Warehouse(spark, warehouse_dir).row_counts()


# --- jobs over a delivery folder ------------------------------------------------------


def _source(data_dir: str, delivery: str) -> tuple[str, str]:
    """A glob matching one delivered table, with its folder as base path."""
    path = table_path(data_dir, delivery)
    return f"{path[:-1]}[{path[-1]}]", data_dir.rstrip("/")


def _stream(spark: SparkSession, data_dir: str, delivery: str) -> DataFrame:
    source, base = _source(data_dir, delivery)
    return raw_listing_stream(spark, source, base)


def _cleaned_so_far(spark: SparkSession, data_dir: str, delivery: str, work: str) -> DataFrame:
    """Clean what has arrived into ``work`` and return the cleaned table as a stream."""
    run_cleaning(spark, _stream(spark, data_dir, delivery), read_zone_lookup(spark, data_dir),
                 f"{work}/cleaned", f"{work}/cleaning")
    return cleaned_stream(spark, f"{work}/cleaned")


def stream_clean_listings(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          delivery: str = "listings_raw") -> DataFrame:
    """Clean arriving raw listing files into a continuously appended table."""
    work = work_dir or new_work_dir(spark, "stream-clean")
    return run_cleaning(
        spark, _stream(spark, data_dir, delivery), read_zone_lookup(spark, data_dir),
        f"{work}/cleaned", f"{work}/checkpoint",
    )


def stream_zone_distribution(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             delivery: str = "listings_raw") -> DataFrame:
    """Running count of cleaned listings per zone."""
    work = work_dir or new_work_dir(spark, "stream-zones")
    rows = _cleaned_so_far(spark, data_dir, delivery, work)
    agg = rows.groupBy("zone").agg(F.count(F.lit(1)).alias("count"))
    out = run_complete_aggregate(spark, agg, f"{work}/zone_distribution", f"{work}/checkpoint")
    return out.orderBy(F.col("count").desc(), F.col("zone").asc())


def stream_unmapped_locations(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                              delivery: str = "listings_raw") -> DataFrame:
    """Running list of arriving locations the zone lookup does not know."""
    work = work_dir or new_work_dir(spark, "stream-unmapped")
    rows = _cleaned_so_far(spark, data_dir, delivery, work)
    agg = (
        rows.filter(F.col("location").isNotNull() & (F.col("zone") == clean.OTHER_ZONE))
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    out = run_complete_aggregate(spark, agg, f"{work}/unmapped_locations", f"{work}/checkpoint")
    return out.orderBy(F.col("count").desc(), F.col("location").asc())


def stream_neighbourhood_ratings(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                 delivery: str = "listings_raw") -> DataFrame:
    """Every neighbourhood's mean rating [2] and rated count, kept current."""
    work = work_dir or new_work_dir(spark, "stream-ratings")
    rows = _cleaned_so_far(spark, data_dir, delivery, work)
    facts = star.listing_facts(rows).filter(F.col("rating").isNotNull())
    agg = facts.groupBy("neighbourhood", "zone").agg(
        rounded_avg("rating", 2).alias("avg_rating"), F.count(F.lit(1)).alias("n")
    )
    out = run_complete_aggregate(spark, agg, f"{work}/neighbourhood_ratings", f"{work}/checkpoint")
    return out.orderBy(F.col("avg_rating").desc(), F.col("neighbourhood").asc())


def stream_star_append(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       delivery: str = "listings_raw") -> DataFrame:
    """Load arriving listing files into the warehouse batch by batch."""
    work = work_dir or new_work_dir(spark, "stream-star")
    return run_star_append(
        spark, _stream(spark, data_dir, delivery), read_zone_lookup(spark, data_dir),
        f"{work}/warehouse", f"{work}/checkpoint",
    )


__all__ = [
    "cleaned_stream",
    "raw_listing_stream",
    "run_cleaning",
    "run_complete_aggregate",
    "run_star_append",
    "stream_clean_listings",
    "stream_neighbourhood_ratings",
    "stream_star_append",
    "stream_unmapped_locations",
    "stream_zone_distribution",
    "unseen_rows",
]
