"""A listing warehouse stored as Parquet tables under one root folder.

Layout::

    <root>/<table>/<n>/part-*.parquet   rows of one or several loads
    <root>/_snapshots/<version>.json    which of these folders count

Every write goes to folders that the current snapshot does not name, the
dimensions before the fact, and counts once the next snapshot is written, a
single small file.  So a write that stops at any moment, a full replacement
included, leaves the tables as they were, and the next write takes over the
folders that it left.  All rows carry the number of their load.

One process may write at a time, however many read.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.operators.totals import SUMS
from platewise.schemas import CLEANED_SCHEMA, DIMENSION_TABLES, FACT_TABLE, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from platewise.sources.storage import Storage

LOAD = "load_batch"
SNAPSHOTS = "_snapshots"
# The newest version of every listing, kept beside the star when deliveries are merged.
LISTINGS_TABLE = "listings"
# Every load's totals per member, which reports add up instead of reading all facts.
TOTALS_TABLE = "report_totals"
TOTALS_SCHEMA = T.StructType(
    [T.StructField("grouping", T.StringType()), T.StructField("member", T.StringType())]
    + [T.StructField(c, T.DecimalType(20, 1) if c.endswith("rating_sum") else T.LongType()) for c in SUMS]
)
# Cleaned rows that a load set aside, each with the columns at fault.
QUARANTINE_TABLE = "quarantine"
QUARANTINE_SCHEMA = T.StructType([*CLEANED_SCHEMA.fields, T.StructField("faults", T.ArrayType(T.StringType()))])
SCHEMAS = {**WAREHOUSE_SCHEMAS, LISTINGS_TABLE: CLEANED_SCHEMA, TOTALS_TABLE: TOTALS_SCHEMA,
           QUARANTINE_TABLE: QUARANTINE_SCHEMA}
# Files that hold less are packed together; packed ones are planned larger, as they may come out smaller.
SMALL_FILE = 100 << 20
PACKED_FILE = 160 << 20

# Parts of the listings table that are rewritten on their own.
LISTING_BUCKETS = 256

# Id column of each table; snapshots record its largest value.
ID_COLUMNS = {
    "dim_location": "location_id",
    "dim_restaurant": "restaurant_id",
    "dim_cuisine": "cuisine_id",
    "dim_restaurant_type": "rest_type_id",
    "fact_restaurant_performance": "id",
}


class Warehouse:
    """Reads and writes the five star tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.storage = Storage(spark, self.root)

    # -- snapshots and reads -------------------------------------------------------------

    def snapshot(self) -> dict:
        """The newest snapshot: version, loads (number, source, rows, max_ids) and folders of each table."""
        versions = [int(n[:-5]) for n in self.storage.names(SNAPSHOTS) if n.endswith(".json") and n[:-5].isdigit()]
        if not versions:
            return {"version": 0, "loads": [], "folders": {}}
        return json.loads(self.storage.read(f"{SNAPSHOTS}/{max(versions):012d}.json"))

    def committed_batches(self) -> list[int]:
        """Numbers of the finished loads that the tables hold."""
        return sorted(load["number"] for load in self.snapshot()["loads"])

    def max_ids(self) -> dict[str, int]:
        """Largest id that each table ever held since its last replacement (0 if none)."""
        loads = self.snapshot()["loads"]
        return {name: max([load["max_ids"].get(name) or 0 for load in loads], default=0) for name in WAREHOUSE_TABLES}

    def has_source(self, source: str) -> bool:
        """Whether a load tagged ``source`` has committed."""
        return any(load["source"] == source for load in self.snapshot()["loads"])

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        """Rows of some of a table's folders, with their load."""
        schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in SCHEMAS[name].fields)}, {LOAD} int"
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{folder}" for folder in folders))

    def table(self, name: str, batches: list[int] | None = None) -> DataFrame:
        """A table's rows (or those of the given loads)."""
        df = self.read_folders(name, self.snapshot()["folders"].get(name, []))
        if batches is not None:
            df = df.filter(F.col(LOAD).isin(batches))
        return df.select(*[f.name for f in SCHEMAS[name].fields])

    def tables(self, batches: list[int] | None = None) -> dict[str, DataFrame]:
        return {name: self.table(name, batches) for name in WAREHOUSE_TABLES}

    def row_counts(self) -> DataFrame:
        """(table_name, row_count), summed from the snapshot, so no table is scanned."""
        loads = self.snapshot()["loads"]
        rows = [(name, sum(load["rows"].get(name, 0) for load in loads)) for name in WAREHOUSE_TABLES]
        return self.spark.createDataFrame(rows, "table_name string, row_count long")

    def scanned_row_counts(self) -> DataFrame:
        """(table_name, row_count) counted from the stored rows."""
        parts = [
            self.table(name).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
            for name in WAREHOUSE_TABLES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def file_counts(self) -> dict[str, int]:
        """How many data files a reader of each table opens."""
        folders = self.snapshot()["folders"]
        return {name: len(self.read_folders(name, folders[name]).inputFiles()) if folders.get(name) else 0
                for name in WAREHOUSE_TABLES}

    # -- writes -------------------------------------------------------------------------

    def new_folder(self, table: str) -> str:
        """A folder that no reader uses; what a stopped write left there is overwritten."""
        used = {"/".join(folder.split("/")[:2]) for folder in self.snapshot()["folders"].get(table, [])}
        return next(f"{table}/{n}" for n in range(len(used) + 1) if f"{table}/{n}" not in used)

    def write_rows(self, table: str, df: DataFrame) -> str:
        """Store rows that carry their load; returns their folder, which counts once a snapshot names it."""
        folder = self.new_folder(table)
        self.storage.made(folder)
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields], F.col(LOAD).cast("int"))
        typed.write.mode("overwrite").parquet(f"{self.root}/{folder}")
        return folder

    def listing_bucket(self) -> F.Column:
        """The bucket of a listing: by url and category, or by all its values if it lacks one of them."""
        key = F.when(F.col("url").isNotNull() & F.col("listed_in_type").isNotNull(), F.xxhash64("url", "listed_in_type"))
        return F.pmod(F.coalesce(key, F.xxhash64(*CLEANED_SCHEMA.names)), F.lit(LISTING_BUCKETS)).cast("int")

    def merge_listings(self, delivery: DataFrame) -> list[str]:
        """Merge cleaned listings into the stored ones; returns the folders of the merged table.

        A listing is a url in a category.  Its newest version is a row of the
        later delivery, of several the one with most votes.  Rows without url
        or category stay, equal ones once.  Only buckets that the delivery
        touches are read and written; a snapshot must name them to count.
        """
        delivery = delivery.select(*CLEANED_SCHEMA.names)
        touched = {r[0] for r in delivery.select(self.listing_bucket()).distinct().collect()}
        stored = self.snapshot()["folders"].get(LISTINGS_TABLE, [])
        changed = [f for f in stored if int(f.rpartition("=")[2]) in touched]
        both = self.read_folders(LISTINGS_TABLE, changed).withColumn(LOAD, F.lit(0)).unionByName(
            delivery.withColumn(LOAD, F.lit(1)))
        whole = F.struct(*CLEANED_SCHEMA.names)
        keyless = F.when(F.col("url").isNull() | F.col("listed_in_type").isNull(), whole)
        newest = both.groupBy("url", "listed_in_type", keyless.alias("keyless")).agg(
            F.max_by(whole, F.struct(LOAD, "votes")).alias("newest")).select("newest.*")
        folder = self.new_folder(LISTINGS_TABLE)
        newest.withColumns({LOAD: F.lit(0), "bucket": self.listing_bucket()}).repartition("bucket").write.partitionBy(
            "bucket").mode("overwrite").parquet(f"{self.root}/{folder}")
        written = [f"{folder}/{name}" for name in self.storage.names(folder) if name.startswith("bucket=")]
        for name in written:
            self.storage.made(name)
        return [f for f in stored if f not in changed] + written

    def commit(self, loads: list[dict], folders: dict[str, list[str]]) -> None:
        """Make ``folders`` the tables, in one step, then remove what was replaced."""
        before = self.snapshot()
        version = before["version"] + 1
        name = f"{SNAPSHOTS}/{version:012d}.json"
        self.storage.write_new(name, json.dumps({"version": version, "loads": loads, "folders": folders}, indent=1))
        self.storage.remove_others({name, *(folder for used in folders.values() for folder in used)})

    def write_load(self, dims: dict[str, DataFrame], fact: DataFrame, replace_all: bool, source: str | None = None,
                   listings: list[str] | None = None, totals: DataFrame | None = None,
                   set_aside: DataFrame | None = None) -> int:
        """Write one load: dimensions first, then the fact, then the snapshot; returns its number.

        ``replace_all`` puts it in the place of all earlier loads.  ``listings``
        are the folders of the listings table from then on, ``totals`` the load's,
        ``set_aside`` the rows that it kept out.
        """
        before = self.snapshot()
        number = 0 if replace_all else 1 + max([load["number"] for load in before["loads"]], default=-1)
        folders = {} if replace_all else {name: list(used) for name, used in before["folders"].items()}
        if listings is not None:
            folders[LISTINGS_TABLE] = listings
        load = {"number": number, "source": source, "rows": {}, "max_ids": {},
                "committed_at": datetime.datetime.now(datetime.timezone.utc).isoformat()}
        for name in DIMENSION_TABLES + [FACT_TABLE]:
            df = (fact if name == FACT_TABLE else dims[name]).withColumn(LOAD, F.lit(number))
            folder = self.write_rows(name, df)
            load["rows"][name], load["max_ids"][name] = self.read_folders(name, [folder]).agg(
                F.count(F.lit(1)), F.max(ID_COLUMNS[name])).first()
            folders[name] = folders.get(name, []) + [folder]
        if totals is not None:
            folder = self.write_rows(TOTALS_TABLE, totals.coalesce(1).withColumn(LOAD, F.lit(number)))
            folders[TOTALS_TABLE] = folders.get(TOTALS_TABLE, []) + [folder]
        if set_aside is not None:
            folder = self.write_rows(QUARANTINE_TABLE, set_aside.withColumn(LOAD, F.lit(number)))
            folders[QUARANTINE_TABLE] = folders.get(QUARANTINE_TABLE, []) + [folder]
        self.commit([load] if replace_all else before["loads"] + [load], folders)
        return number

    def reset(self) -> None:
        """Replace the five tables with empty typed ones; safe to repeat."""
        empty = {name: self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[name]) for name in WAREHOUSE_TABLES}
        self.write_load(empty, empty[FACT_TABLE], replace_all=True)

    def compact(self) -> None:
        """Pack small files into large ones, without changing a row.

        Only folders with small files are rewritten.  Rows are stored in the
        order of their ids, and the tables change all at once.
        """
        before = self.snapshot()
        folders = dict(before["folders"])
        for name in [*WAREHOUSE_TABLES, TOTALS_TABLE]:
            sizes = {folder: self.storage.size(folder) for folder in folders.get(name, [])}
            files = {folder: len(self.read_folders(name, [folder]).inputFiles()) for folder in sizes}
            small = [folder for folder in sizes if sizes[folder] < SMALL_FILE * files[folder]]
            parts = max(1, sum(sizes[folder] for folder in small) // PACKED_FILE)
            if sum(files[folder] for folder in small) <= parts:
                continue
            key = ID_COLUMNS.get(name, "member")
            rows = self.read_folders(name, small)
            rows = rows.coalesce(1) if parts == 1 else rows.repartitionByRange(parts, key)
            packed = self.write_rows(name, rows.sortWithinPartitions(key))
            folders[name] = [folder for folder in folders[name] if folder not in small] + [packed]
        if folders != before["folders"]:
            self.commit(before["loads"], folders)

    def register_views(self, prefix: str = "") -> None:
        """Register the tables as temporary views for ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(f"{prefix}{name}")
