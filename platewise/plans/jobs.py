"""Jobs that store results: the cleaned table, the warehouse and refreshes.

Each stages its intermediate tables in the folder it is given (by default a
fresh folder under the session's checkpoint root), reads them back so later
steps start from stored data rather than a long lineage, validates before it
writes, and returns a small DataFrame describing what it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import analytics, clean, clustering, dashboard, members, profile, star, totals
from platewise.operators.common import assign_surrogate_keys, input_fingerprint, stage, store
from platewise.plans.inputs import raw_listings
from platewise.schemas import CLEANED_SCHEMA, DIMENSION_TABLES, WAREHOUSE_SCHEMAS
from platewise.session import new_work_dir
from platewise.sources import files
from platewise.sources.storage import passing_folder
from platewise.sources.tables import read_cluster_names, read_zone_lookup
from platewise.sources.warehouse import LISTINGS_TABLE, QUARANTINE_TABLE, TOTALS_TABLE, Warehouse

# --- the cleaned table ---------------------------------------------------------------


def stage_cleaned(spark: SparkSession, raw: DataFrame, zone_lookup: DataFrame, folder: str) -> DataFrame:
    """Clean ``raw``, store it at ``folder``, read it back."""
    return store(clean.clean_listings(raw, zone_lookup), folder)


def clean_listings(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   lake_uri: str | None = None, raw_path: str | None = None) -> DataFrame:
    """Clean a delivery and store it, replacing any earlier cleaned table.

    Reads ``listings_raw`` from ``data_dir`` (or raw CSV files at
    ``raw_path``), writes ``<output_dir>/cleaned``, publishes the same table at
    ``lake_uri`` (default ``<output_dir>/lake/cleaned``) and writes the
    unmapped-location and zone reports beside it.  Returns the stored table.
    """
    out = output_dir or new_work_dir(spark, "cleaned-listings")
    raw = files.read_listings_csv(spark, raw_path) if raw_path else raw_listings(spark, data_dir)
    stored = stage_cleaned(spark, raw, read_zone_lookup(spark, data_dir), f"{out}/cleaned")
    files.publish(stored, lake_uri or f"{out}/lake/cleaned")
    clean.unmapped_locations(stored).write.mode("overwrite").parquet(f"{out}/unmapped_locations")
    clean.zone_distribution(stored).write.mode("overwrite").parquet(f"{out}/zone_distribution")
    return stored


def write_clean_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the cleaned listings as one header CSV data set; return it read back."""
    out = output_dir or new_work_dir(spark, "cleaned-csv")
    cleaned = clean.clean_listings(raw_listings(spark, data_dir), read_zone_lookup(spark, data_dir))
    files.write_csv(cleaned, f"{out}/cleaned_csv")
    return files.read_csv_table(spark, f"{out}/cleaned_csv", CLEANED_SCHEMA)


# --- the warehouse -------------------------------------------------------------------


def validate(built: star.Star) -> None:
    """Raise ``ConstraintViolation`` listing every non-zero check."""
    bad = star.constraint_violations(built).filter(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in bad)
        raise star.ConstraintViolation(f"warehouse load refused: {detail}")


def load_cleaned(spark: SparkSession, cleaned: DataFrame, warehouse_dir: str,
                 listings: list[str] | None = None, set_aside: DataFrame | None = None) -> DataFrame:
    """Replace the warehouse with the star of ``cleaned``; return row counts.

    Validation runs first and nothing is written if it fails.  The dimensions
    are written before the fact and the tables change in one last step, so
    until then readers find the earlier ones, also if the run stops.
    ``listings`` are folders of merged listings that belong to the load,
    ``set_aside`` the rows that were kept out of it.
    """
    wh = Warehouse(spark, warehouse_dir)
    with passing_folder(spark, "star") as folder:
        built = star.build_star(cleaned, folder)
        validate(built)
        tables = built.tables()
        wh.write_load({n: tables[n] for n in DIMENSION_TABLES}, tables[star.FACT_TABLE], replace_all=True,
                      listings=listings, totals=totals.report_totals(star.listing_facts(cleaned)), set_aside=set_aside)
    return wh.row_counts()


def load_star_schema(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Clean ``listings_raw``, build and validate the star, replace the warehouse."""
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    return load_delivery(spark, data_dir, "listings_raw", root)


def load_delivery(spark: SparkSession, data_dir: str, delivery: str, warehouse_dir: str) -> DataFrame:
    """Replace the warehouse with the star of one delivery; return row counts."""
    with passing_folder(spark, "cleaned") as folder:
        cleaned = stage_cleaned(spark, raw_listings(spark, data_dir, delivery), read_zone_lookup(spark, data_dir), folder)
        return load_cleaned(spark, cleaned, warehouse_dir)


def load_with_quarantine(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the listings that keep the warehouse's rules and store the others apart, with what is wrong.

    Returns (table_name, column_name, row_count): the size of every table under
    ``all``, and for ``quarantine`` also the rows that each column kept out.
    """
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    with passing_folder(spark, "cleaned") as folder:
        cleaned = clean.clean_listings(raw_listings(spark, data_dir), read_zone_lookup(spark, data_dir))
        checked = store(members.with_faults(cleaned), folder)
        bad = F.size("faults") > 0
        counts = load_cleaned(spark, checked.filter(~bad).drop("faults"), root, set_aside=checked.filter(bad))
    apart = members.fault_counts(Warehouse(spark, root).table(QUARANTINE_TABLE))
    return counts.select("table_name", F.lit("all").alias("column_name"), "row_count").unionByName(
        apart.select(F.lit(QUARANTINE_TABLE).alias("table_name"), "column_name", "row_count"))


def unify_member_spellings(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the warehouse with one spelling per member; return the spellings that gave way.

    Rows without a name, which can be no facts, are set aside as in ``load_with_quarantine``.
    """
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    lookup = read_zone_lookup(spark, data_dir)
    with passing_folder(spark, "cleaned") as folder:
        cleaned = stage_cleaned(spark, raw_listings(spark, data_dir), lookup, f"{folder}/own")
        spellings = stage(spark, members.double_spellings(cleaned, lookup), "spellings")
        kept = store(members.with_faults(members.respelt(cleaned, spellings, lookup)), f"{folder}/kept")
        load_cleaned(spark, kept.filter("name IS NOT NULL").drop("faults"), root, set_aside=kept.filter("name IS NULL"))
    return spellings


def append_delivery(spark: SparkSession, data_dir: str, delivery: str, warehouse_dir: str,
                    source: str | None = None) -> DataFrame:
    """Clean one delivery on its own and append it to the warehouse; return row counts."""
    with passing_folder(spark, "cleaned") as folder:
        cleaned = stage_cleaned(spark, raw_listings(spark, data_dir, delivery), read_zone_lookup(spark, data_dir), folder)
        return append_cleaned(spark, cleaned, warehouse_dir, source)


def _new_members(members: DataFrame, stored: DataFrame, key: str, id_col: str, first_id: int) -> DataFrame:
    """Members whose natural key is not stored yet, numbered from ``first_id``.
    Keys compare exactly, a null key equal to a null."""
    fresh = members.join(stored.select(key), members[key].eqNullSafe(stored[key]), "left_anti")
    return assign_surrogate_keys(fresh, [key], id_col, start=first_id)


_MEMBER_BUILDERS = {
    "dim_location": star.location_members,
    "dim_restaurant": star.restaurant_members,
    "dim_cuisine": star.cuisine_members,
    "dim_restaurant_type": star.type_members,
}


def append_cleaned(spark: SparkSession, cleaned: DataFrame, warehouse_dir: str,
                   source: str | None = None) -> DataFrame:
    """Append one cleaned delivery to the warehouse; return row counts.

    Dimensions gain only natural keys they lack, numbered above the current
    maximum; existing members keep their ids.  Every fact of the delivery is
    added, even one equal to a stored fact.  A load tagged ``source`` (a stream
    passes its checkpoint and micro-batch id) that has already committed is
    skipped, so replays never store anything twice.
    """
    wh = Warehouse(spark, warehouse_dir)
    if source is not None and wh.has_source(source):
        return wh.row_counts()
    stored = wh.tables()
    largest = wh.max_ids()
    # New members are staged: the facts' plan and the validation both read them.
    with passing_folder(spark, "append") as staging:
        new_dims = {}
        for name in DIMENSION_TABLES:
            key, id_col = star.NATURAL_KEYS[name]
            schema = WAREHOUSE_SCHEMAS[name]
            members = _MEMBER_BUILDERS[name](cleaned)
            if name == "dim_cuisine":
                members = members.withColumn("cuisine_category", F.lit(None).cast("string"))
            added = _new_members(members, stored[name], key, id_col, largest[name] + 1)
            typed = added.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
            new_dims[name] = store(typed, f"{staging}/{name}")
        all_dims = {n: stored[n].unionByName(new_dims[n]) for n in DIMENSION_TABLES}
        fact = star.build_fact(cleaned, all_dims, f"{staging}/{star.FACT_TABLE}", largest[star.FACT_TABLE] + 1)
        validate(star.Star(fact=fact, **all_dims))
        narrow = star.Star(fact=fact, **new_dims).tables()
        wh.write_load({n: narrow[n] for n in DIMENSION_TABLES}, narrow[star.FACT_TABLE], replace_all=False,
                      source=source, totals=totals.report_totals(star.listing_facts(cleaned)))
    return wh.row_counts()


def append_listing_batch(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                         delivery: str = "listing_refresh") -> DataFrame:
    """Load ``listings_raw``, then append a later delivery cleaned on its own."""
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    load_star_schema(spark, data_dir, root)
    return append_delivery(spark, data_dir, delivery, root)


def resume_load(spark: SparkSession, cleaned: DataFrame, warehouse_dir: str) -> DataFrame:
    """Finish a first load that stopped part-way; return row counts.

    Such a load is unfinished as long as nothing has committed.  It is then run
    again from the start and overwrites what the stopped run wrote.  Otherwise
    the warehouse is left as it is: an append or a replacement that stopped
    changed nothing, and is finished by running it again.
    """
    wh = Warehouse(spark, warehouse_dir)
    if not wh.committed_batches():
        return load_cleaned(spark, cleaned, warehouse_dir)
    return wh.row_counts()


def compact_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Pack the warehouse's small files; return (table_name, row_count, files_before, files_after)."""
    wh = Warehouse(spark, warehouse_dir)
    before = wh.file_counts()
    wh.compact()
    after = wh.file_counts()
    files = spark.createDataFrame([(n, before[n], after[n]) for n in before],
                                  "table_name string, files_before long, files_after long")
    return wh.row_counts().join(files, "table_name").select("table_name", "row_count", "files_before", "files_after")


def update_report_totals(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Totals per member after a later delivery; only its own facts are read for the update."""
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    append_listing_batch(spark, data_dir, root)
    return totals.added_up(Warehouse(spark, root).table(TOTALS_TABLE))


def merge_delivery(spark: SparkSession, data_dir: str, delivery: str, warehouse_dir: str) -> DataFrame:
    """Merge one delivery into the stored listings, each in its newest version; return them all.

    The warehouse becomes the star of the merged listings.  Both change in one
    step, after validation.  Merging a delivery again changes nothing.
    """
    wh = Warehouse(spark, warehouse_dir)
    with passing_folder(spark, "cleaned") as folder:
        cleaned = stage_cleaned(spark, raw_listings(spark, data_dir, delivery), read_zone_lookup(spark, data_dir), folder)
        listings = wh.merge_listings(cleaned)
    merged = wh.read_folders(LISTINGS_TABLE, listings).select(*CLEANED_SCHEMA.names)
    load_cleaned(spark, merged, warehouse_dir, listings)
    return wh.table(LISTINGS_TABLE)


def merge_latest_listings(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store ``listings_raw``, then merge the later delivery: every listing once, in its newest version."""
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    merge_delivery(spark, data_dir, "listings_raw", root)
    return merge_delivery(spark, data_dir, "listing_refresh", root)


# --- accounting and refresh reports ----------------------------------------------------


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every raw listing went: raw, repeated, cleaned, dropped, loaded."""
    raw = raw_listings(spark, data_dir)
    cleaned = stage(spark, clean.clean_listings(raw, read_zone_lookup(spark, data_dir)), "reconciliation")
    located = F.col("location").isNotNull()
    rows = cleaned.agg(
        F.count(F.lit(1)).alias("cleaned_rows"),
        F.count_if(~located).alias("null_location_rows"),
        F.count_if(located & F.col("name").isNull()).alias("null_name_rows"),
        F.count_if(located & F.col("name").isNotNull()).alias("fact_rows"),
        F.count_if(located & F.col("name").isNotNull() & F.col("rate").isNotNull()).alias("rated_fact_rows"),
        F.count_if(located & (F.col("zone") == clean.OTHER_ZONE)).alias("unmapped_rows"),
    )
    raw_counts = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    dups = profile.duplicate_count(raw).select(F.col("duplicates").alias("duplicate_rows"))
    dims = [
        _MEMBER_BUILDERS[name](cleaned).agg(F.count(F.lit(1)).alias(f"{name}_rows"))
        for name in DIMENSION_TABLES
    ]
    wide = raw_counts.crossJoin(dups).crossJoin(rows)
    for d in dims:
        wide = wide.crossJoin(d)
    order = ["raw_rows", "duplicate_rows", "cleaned_rows", "null_location_rows", "null_name_rows",
             "fact_rows", "rated_fact_rows", "unmapped_rows"] + [f"{n}_rows" for n in DIMENSION_TABLES]
    return wide.select(*[F.col(c).cast("long") for c in order]).unpivot([], order, "measure", "value")


def refresh_member_changes(spark: SparkSession, data_dir: str, delivery: str = "listing_refresh") -> DataFrame:
    """Dimension members a later delivery would add, with its facts carrying each."""
    lookup = read_zone_lookup(spark, data_dir)
    first = clean.clean_listings(raw_listings(spark, data_dir), lookup)
    later = stage(spark, clean.clean_listings(raw_listings(spark, data_dir, delivery), lookup), "refresh")
    later_facts = star.listing_facts(later)
    parts = []
    for name in DIMENSION_TABLES:
        key, _ = star.NATURAL_KEYS[name]
        old = _MEMBER_BUILDERS[name](first).select(key)
        new = _MEMBER_BUILDERS[name](later).select(key)
        added = new.join(old, new[key].eqNullSafe(old[key]), "left_anti")
        carried = later_facts.groupBy(key).agg(F.count(F.lit(1)).alias("n_facts"))
        parts.append(
            added.join(carried, added[key].eqNullSafe(carried[key]), "left").select(
                F.lit(name).alias("dimension"),
                added[key].alias("member"),
                F.coalesce(F.col("n_facts"), F.lit(0)).cast("long").alias("n_facts"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("dimension", "member")


def facts_after_refresh(spark: SparkSession, data_dir: str, delivery: str = "listing_refresh") -> DataFrame:
    """Facts of ``listings_raw`` plus those of a later delivery, each cleaned on its own."""
    lookup = read_zone_lookup(spark, data_dir)
    first = star.listing_facts(clean.clean_listings(raw_listings(spark, data_dir), lookup))
    later = star.listing_facts(clean.clean_listings(raw_listings(spark, data_dir, delivery), lookup))
    return first.unionByName(later)


def top_neighbourhoods_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated neighbourhoods once the later delivery is appended."""
    return analytics.top_neighbourhoods(facts_after_refresh(spark, data_dir))


def cuisine_rankings_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuisine popularity and quality ranks once the later delivery is appended,
    so new cuisines and re-sent listings show in the ranking."""
    return analytics.cuisine_rankings(facts_after_refresh(spark, data_dir))


# --- whole runs ----------------------------------------------------------------------


def _summary(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    parts = [
        spark.read.parquet(f"{folder}/{n}").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(n).alias("report"), "rows")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_raw_listings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every raw profile report; return (report, rows)."""
    out = output_dir or new_work_dir(spark, "raw-profile")
    raw = raw_listings(spark, data_dir)
    reports = {
        "table_shape": profile.table_shape(raw),
        "null_report": profile.null_report(raw),
        "raw_value_counts": profile.raw_value_counts(raw),
        "distinct_locations": profile.distinct_values(raw, "location"),
        "top_primary_cuisines": profile.top_primary_cuisines(raw),
        "duplicate_count": profile.duplicate_count(raw),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return _summary(spark, out, list(reports))


DASHBOARD_DATASETS = {
    "rating_by_neighbourhood": dashboard.rating_by_neighbourhood,
    "cuisine_scatter": dashboard.cuisine_scatter,
    "online_order_kpis": dashboard.online_order_kpis,
    "cost_box_stats": dashboard.cost_box_stats,
    "type_volume_share": dashboard.type_volume_share,
}


def refresh_dashboard_datasets(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                               zones=None, types=None, online: bool | None = None) -> DataFrame:
    """Load the warehouse, then write the five chart datasets from its tables.

    The datasets read the stored warehouse (facts joined to their members),
    narrowed by the optional filters.  Returns (report, rows).
    """
    out = output_dir or new_work_dir(spark, "dashboard")
    load_star_schema(spark, data_dir, f"{out}/warehouse")
    stored = Warehouse(spark, f"{out}/warehouse").tables()
    view = star.Star(fact=stored[star.FACT_TABLE], **{n: stored[n] for n in DIMENSION_TABLES}).listing_view()
    listings = dashboard.filter_listings(view, zones, types, online)
    for name, build in DASHBOARD_DATASETS.items():
        build(listings).write.mode("overwrite").parquet(f"{out}/{name}")
    return _summary(spark, out, list(DASHBOARD_DATASETS))


# Reports over all facts, and those that follow from the stored totals.
LISTING_REPORTS = {
    "cost_quartiles": analytics.cost_quartiles,
    "popular_underperformers": analytics.popular_underperformers,
}
TOTALS_REPORTS = {
    "cuisine_rankings": totals.cuisine_rankings,
    "online_order_impact": totals.online_order_impact,
    "type_performance": totals.type_performance,
    "zone_market_gap": totals.zone_market_gap,
}


def reports_from_totals(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The five reports that need no facts, only totals of all loads and the neighbourhoods' zones."""
    stored = totals.added_up(warehouse.table(TOTALS_TABLE))
    return {"top_neighbourhoods": totals.top_neighbourhoods(stored, warehouse.table("dim_location"))} | {
        name: build(stored) for name, build in TOTALS_REPORTS.items()}


def nightly_listing_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            delivery: str = "listing_refresh") -> DataFrame:
    """The whole flow for a new delivery.

    Loads ``listings_raw`` when the warehouse under ``output_dir`` has no
    committed load yet, appends the new delivery (cleaned on its own), then
    recomputes the seven reports and the neighbourhood clusters from the
    stored warehouse.  Rerunning it after a failure neither loads nor
    appends anything twice.  Returns (report, rows) for everything it wrote.
    """
    out = output_dir or new_work_dir(spark, "nightly")
    root = f"{out}/warehouse"
    if not Warehouse(spark, root).committed_batches():
        load_star_schema(spark, data_dir, root)
    # Tag the append with the delivery's files, so a retried run that already
    # committed it does not append it again; a re-sent file has a new tag.
    fingerprint = input_fingerprint(raw_listings(spark, data_dir, delivery))
    append_delivery(spark, data_dir, delivery, root, source=f"delivery:{delivery}:{fingerprint}" if fingerprint else None)
    stored = Warehouse(spark, root).tables()
    view = star.Star(fact=stored[star.FACT_TABLE], **{n: stored[n] for n in DIMENSION_TABLES}).listing_view()
    view.write.mode("overwrite").parquet(f"{out}/listing_view")
    listings = spark.read.parquet(f"{out}/listing_view")
    reports = {name: build(listings) for name, build in LISTING_REPORTS.items()}
    reports |= reports_from_totals(Warehouse(spark, root))
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{out}/{name}")
    points = clustering.complete_features(clustering.neighbourhood_features(listings))
    points.write.mode("overwrite").parquet(f"{out}/complete_features")
    model = clustering.cluster_neighbourhoods(spark.read.parquet(f"{out}/complete_features"))
    model.assignments.write.mode("overwrite").parquet(f"{out}/neighbourhood_clusters")
    profiles = clustering.cluster_profiles(model.assignments, read_cluster_names(spark, data_dir))
    profiles.write.mode("overwrite").parquet(f"{out}/cluster_profiles")
    names = list(reports) + ["complete_features", "neighbourhood_clusters", "cluster_profiles"]
    return _summary(spark, out, names)
