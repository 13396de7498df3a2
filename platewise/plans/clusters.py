"""Neighbourhood clustering jobs over a delivery folder.

The complete feature table is written once as Parquet under the session's
shared checkpoint folder, so the many small k-means jobs never
recompute the aggregation over all listings, and a lost executor costs a
re-read rather than a re-aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import analytics, clustering, dashboard
from platewise.operators.common import stage
from platewise.plans.inputs import facts
from platewise.schemas import FEATURE_COLUMNS
from platewise.session import new_work_dir
from platewise.sources.tables import read_cluster_names


def features(spark: SparkSession, data_dir: str, delivery: str = "listings_raw") -> DataFrame:
    """Six dining features per neighbourhood of one delivery."""
    return clustering.neighbourhood_features(facts(spark, data_dir, delivery))


def points(spark: SparkSession, data_dir: str, delivery: str = "listings_raw") -> DataFrame:
    """Complete features of a delivery, written once to the checkpoint folder."""
    return stage(spark, clustering.complete_features(features(spark, data_dir, delivery)), "features")


def neighbourhood_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six dining features per neighbourhood with at least five rated listings."""
    return features(spark, data_dir)


def approx_cuisine_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood features with a sketched distinct-cuisine count."""
    return clustering.neighbourhood_features(facts(spark, data_dir), approx_diversity=True)


def complete_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhoods whose six features are all present, ready for clustering."""
    return clustering.complete_features(features(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six features as z-scores with the population deviation."""
    return clustering.standardize_features(complete_features(spark, data_dir))


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least within-cluster sum of squares for k = 2..10, to choose the number of clusters."""
    return clustering.elbow_curve(points(spark, data_dir))


def fit(spark: SparkSession, data_dir: str) -> clustering.ClusterModel:
    """The k-means model of the delivery's neighbourhoods (scaling moments, centres, assignments)."""
    return clustering.cluster_neighbourhoods(points(spark, data_dir))


def cluster_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each neighbourhood's k-means cluster (k = 4) with its unscaled features."""
    model = fit(spark, data_dir)
    return model.assignments.select("neighbourhood", "zone", *FEATURE_COLUMNS, "cluster")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of neighbourhoods in each cluster."""
    return clustering.cluster_sizes(fit(spark, data_dir).assignments)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, display name and mean unscaled features of each cluster."""
    return clustering.cluster_profiles(fit(spark, data_dir).assignments, read_cluster_names(spark, data_dir))


def top_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most-voted neighbourhoods in each cluster."""
    return clustering.top_cluster_members(fit(spark, data_dir).assignments)


def cluster_zone_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How clusters spread across zones, to see whether geography predicts them."""
    return dashboard.cluster_zone_mix(fit(spark, data_dir).assignments)


def cuisine_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuisines a neighbourhood has less of than others in its cluster, to decide what to open where."""
    cuisines = stage(spark, facts(spark, data_dir).select("neighbourhood", "cuisine_name"), "cuisine-facts")
    return analytics.cuisine_gaps(cuisines, fit(spark, data_dir).assignments)


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhoods that keep their cluster once the later delivery is added, to tell if clusters merit names."""
    grown = facts(spark, data_dir).unionByName(facts(spark, data_dir, "listing_refresh"))
    later = stage(spark, clustering.complete_features(clustering.neighbourhood_features(grown)), "features")
    return clustering.cluster_stability(
        fit(spark, data_dir).assignments, clustering.cluster_neighbourhoods(later).assignments)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each neighbourhood's standardised features on the first two principal components."""
    scaled = clustering.standardize_features(points(spark, data_dir))
    return clustering.pca_projection(scaled).points


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of variance explained by each of the first two components."""
    scaled = clustering.standardize_features(points(spark, data_dir))
    return clustering.pca_projection(scaled).explained


def high_vote_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhoods whose mean votes exceed the 85th percentile (labelled on the plot)."""
    return clustering.high_vote_outliers(complete_features(spark, data_dir))


def score_new_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhoods of the later delivery scored against the first one's model."""
    model = fit(spark, data_dir)
    later = points(spark, data_dir, "listing_refresh")
    return clustering.score_neighbourhoods(model, later)


def build_neighbourhood_clusters(spark: SparkSession, data_dir: str,
                                 output_dir: str | None = None) -> DataFrame:
    """The whole clustering run: assignments with projections, plus reports.

    Writes the elbow curve, cluster sizes and profiles, top members per
    cluster and explained variance as Parquet tables under ``output_dir`` (a
    fresh folder under the checkpoint root when not given) and returns one row
    per neighbourhood with its features, cluster and two components.
    """
    out = output_dir or new_work_dir(spark, "neighbourhood-clusters")
    pts = points(spark, data_dir)
    model = clustering.cluster_neighbourhoods(pts)
    projection = clustering.pca_projection(clustering.apply_standardisation(pts, model.moments))
    assignments = model.assignments.select("neighbourhood", "zone", *FEATURE_COLUMNS, "cluster")
    result = assignments.join(projection.points, "neighbourhood")
    reports = {
        "elbow_curve": clustering.elbow_curve(pts),
        "cluster_sizes": clustering.cluster_sizes(model.assignments),
        "cluster_profiles": clustering.cluster_profiles(
            model.assignments, read_cluster_names(spark, data_dir)
        ),
        "top_cluster_members": clustering.top_cluster_members(model.assignments),
        "pca_explained_variance": projection.explained,
        "neighbourhood_clusters": result,
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/neighbourhood_clusters").orderBy("cluster", F.col("neighbourhood"))
