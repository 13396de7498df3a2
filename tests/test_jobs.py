"""Jobs that store data: the cleaned table, its CSV export and the clustering run."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from platewise.operators import clean
from platewise.plans import clusters, jobs
from platewise.plans.inputs import cleaned_listings
from platewise.schemas import CLEANED_COLUMNS
from platewise.sources.files import MISSING_TOKENS


def rows(df):
    return Counter(tuple(r) for r in df.select(*CLEANED_COLUMNS).collect())


def test_clean_listings_job_stores_the_cleaned_table(spark, odd_dir, scratch_dir):
    stored = jobs.clean_listings(spark, odd_dir, scratch_dir)
    assert rows(stored) == rows(cleaned_listings(spark, odd_dir))
    lake = spark.read.parquet(os.path.join(scratch_dir, "lake", "cleaned"))
    assert rows(lake) == rows(stored)
    zones = {r["zone"]: r["count"] for r in spark.read.parquet(os.path.join(scratch_dir, "zone_distribution")).collect()}
    assert sum(zones.values()) == stored.count()


def test_clean_csv_reads_back_without_loss(spark, odd_dir, scratch_dir):
    back = jobs.write_clean_csv(spark, odd_dir, scratch_dir)
    cleaned = cleaned_listings(spark, odd_dir)
    text_columns = [c for c, t in cleaned.dtypes if t == "string"]
    expected = cleaned.select(*[
        F.when(~F.col(c).isin(MISSING_TOKENS), F.col(c)).alias(c) if c in text_columns else F.col(c)
        for c in CLEANED_COLUMNS
    ])
    assert rows(back) == rows(expected)


def test_build_neighbourhood_clusters_writes_every_report(spark, sf0001, scratch_dir):
    result = clusters.build_neighbourhood_clusters(spark, sf0001, scratch_dir)
    assert {"cluster", "pc1", "pc2"} <= set(result.columns)
    n = result.count()
    assert n == clusters.complete_features(spark, sf0001).count()
    elbow = spark.read.parquet(os.path.join(scratch_dir, "elbow_curve")).orderBy("k").collect()
    assert [r["k"] for r in elbow] == list(range(2, min(10, n) + 1))
    sizes = spark.read.parquet(os.path.join(scratch_dir, "cluster_sizes")).collect()
    assert sum(r["count"] for r in sizes) == n
    for name in ("cluster_profiles", "top_cluster_members", "pca_explained_variance"):
        assert spark.read.parquet(os.path.join(scratch_dir, name)).count() > 0


def test_refresh_reports_count_both_deliveries(spark, sf0001):
    assert clean.OTHER_ZONE == "Other"
    after = jobs.facts_after_refresh(spark, sf0001).count()
    first = cleaned_listings(spark, sf0001).filter("location IS NOT NULL AND name IS NOT NULL").count()
    later = cleaned_listings(spark, sf0001, "listing_refresh").filter(
        "location IS NOT NULL AND name IS NOT NULL").count()
    assert after == first + later
