"""Jobs that answer one question over a delivery folder.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds ``listings_raw``,
``zone_lookup`` and the other delivered tables as Parquet, and returns a
DataFrame.  They compose the operators; none of them collects data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.functions import parse_rating as rating_value
from platewise.operators import analytics, clean, dashboard, outlets, profile, star
from platewise.operators.common import stage
from platewise.plans.inputs import cleaned_listings, facts, raw_listings, repeated_listings
from platewise.session import new_work_dir
from platewise.sources.tables import read_zone_lookup

# --- parsing and cleaning --------------------------------------------------------------


def parse_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw rating text with its parsed value."""
    return clean.rating_parse_table(raw_listings(spark, data_dir))


def parse_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw cost text with its parsed value."""
    return clean.cost_parse_table(raw_listings(spark, data_dir))


def parse_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw online-order and table-booking text with its boolean."""
    return clean.flag_parse_table(raw_listings(spark, data_dir))


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed raw listings with rows equal in every column kept once."""
    return clean.dedupe_listings(raw_listings(spark, data_dir))


def assign_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw location with its zone, ``Other`` when unknown."""
    return clean.zone_assignment_table(raw_listings(spark, data_dir), read_zone_lookup(spark, data_dir))


def primary_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw cuisine list with its first-listed cuisine."""
    return clean.primary_cuisine_table(raw_listings(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned listings (not stored; see ``jobs.clean_listings``)."""
    return cleaned_listings(spark, data_dir)


def unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null locations the zone lookup does not know, with row counts."""
    return clean.unmapped_locations(cleaned_listings(spark, data_dir))


def zone_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per zone."""
    return clean.zone_distribution(cleaned_listings(spark, data_dir))


def cleaned_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per cleaned column, for columns that have any."""
    return clean.null_counts(cleaned_listings(spark, data_dir))


# --- warehouse tables ----------------------------------------------------------------


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbourhood dimension: distinct cleaned locations with zone and surrogate id."""
    return star.dim_location(repeated_listings(spark, data_dir))


def dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restaurant dimension: one member per distinct name, a chain's branches sharing it."""
    return star.dim_restaurant(repeated_listings(spark, data_dir))


def dim_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cuisine dimension: distinct first-listed cuisines (empty text left out)."""
    return star.dim_cuisine(repeated_listings(spark, data_dir))


def dim_restaurant_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The establishment-type dimension: distinct whole type strings."""
    return star.dim_restaurant_type(repeated_listings(spark, data_dir))


def _staged_star(spark: SparkSession, data_dir: str) -> star.Star:
    """The star of a delivery.  The cleaned rows are stored first: the star reads
    them several times, which would otherwise repeat the de-duplication."""
    cleaned = stage(spark, cleaned_listings(spark, data_dir), "cleaned")
    return star.build_star(cleaned, new_work_dir(spark, "star"))


def fact_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table keyed to the four dimensions, in warehouse types."""
    return _staged_star(spark, data_dir).tables()["fact_restaurant_performance"]


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, NOT NULL, length and range breaches of the star built from the delivery."""
    return star.constraint_violations(_staged_star(spark, data_dir))


# --- the seven reports ---------------------------------------------------------------


def top_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated neighbourhoods among those with at least ten rated listings."""
    return analytics.top_neighbourhoods(facts(spark, data_dir))


def cuisine_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuisines ranked by total votes and by mean rating, to contrast popularity with quality."""
    return analytics.cuisine_rankings(facts(spark, data_dir))


def online_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating, votes and cost of rated listings with and without online ordering."""
    return analytics.online_order_impact(facts(spark, data_dir))


def cost_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every priced listing placed in a cost quartile within its zone."""
    return analytics.cost_quartiles(facts(spark, data_dir))


def popular_underperformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings voted more than the 90th percentile but rated below the overall mean."""
    return analytics.popular_underperformers(stage(spark, facts(spark, data_dir), "facts"))


def type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment types compared on rating, votes, cost and online ordering, with ranks."""
    return analytics.type_performance(facts(spark, data_dir))


def zone_market_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's mean cost and rating against the city's, flagging market gaps."""
    return analytics.zone_market_gap(facts(spark, data_dir))


def zone_market_gap_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's mean cost and rating against the city's, within every establishment type."""
    return analytics.zone_market_gap_by_type(facts(spark, data_dir))


def refresh_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlets whose rating or votes the later delivery changed, with old and new values."""
    states = [raw_listings(spark, data_dir, delivery).select("url", rating_value("rate").alias("rating"), "votes")
              for delivery in ("listings_raw", "listing_refresh")]
    return analytics.rating_changes(*states)


def review_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlets' shown ratings against the mean of their reviews, to find flattering ones."""
    return analytics.review_rating_gap(
        raw_listings(spark, data_dir).select("url", rating_value("rate").alias("rating"), "votes", "reviews_list"))


def better_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Better-rated outlets to send guests of busy but below-average ones to, at no higher cost."""
    return outlets.better_alternatives(stage(spark, cleaned_listings(spark, data_dir), "cleaned"))


def disappointment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that reviews of busy but below-average outlets use more than others, to learn why they disappoint."""
    busy = outlets.disappointing_outlets(stage(spark, cleaned_listings(spark, data_dir), "cleaned"))
    return outlets.disappointment_words(raw_listings(spark, data_dir), busy)


# --- profiling the raw delivery ------------------------------------------------------


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and type of every raw column."""
    return profile.table_shape(raw_listings(spark, data_dir))


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of each raw column that has nulls, largest first."""
    return profile.null_report(raw_listings(spark, data_dir))


def raw_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent raw rating and cost texts and all type texts, null counted as a value."""
    return profile.raw_value_counts(raw_listings(spark, data_dir))


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw locations in code-point order, with how many there are."""
    return profile.distinct_values(raw_listings(spark, data_dir), "location")


def top_primary_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent first-listed cuisines in the raw rows."""
    return profile.top_primary_cuisines(raw_listings(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw rows repeat an earlier row in every column."""
    return profile.duplicate_count(raw_listings(spark, data_dir))


# --- dashboard datasets and findings -------------------------------------------------


def filter_listings(spark: SparkSession, data_dir: str, zones=None, types=None,
                    online: bool | None = None) -> DataFrame:
    """Warehouse listings narrowed by optional zone, type and online filters."""
    return dashboard.filter_listings(facts(spark, data_dir), zones, types, online)


def rating_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of every neighbourhood, for the dashboard's bar chart."""
    return dashboard.rating_by_neighbourhood(filter_listings(spark, data_dir))


def cuisine_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total votes against mean rating per cuisine, for the popularity-versus-quality scatter."""
    return dashboard.cuisine_scatter(filter_listings(spark, data_dir))


def online_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing count, mean rating and votes per online-order flag and overall, for KPI tiles."""
    return dashboard.online_order_kpis(filter_listings(spark, data_dir))


def cost_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five-number summary of cost for two per zone, for the box plot."""
    return dashboard.cost_box_stats(filter_listings(spark, data_dir))


def approx_cost_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost summary per zone with sketched quartiles, for very large inputs."""
    return dashboard.approx_cost_box_stats(filter_listings(spark, data_dir))


def type_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing count and share of each establishment type, for the donut chart."""
    return dashboard.type_volume_share(filter_listings(spark, data_dir))


def top_decile_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of the most-voted tenth of listings against the overall mean."""
    return dashboard.top_decile_rating_gap(facts(spark, data_dir))


def online_order_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many more votes listings with online ordering get, and how their rating differs."""
    return dashboard.online_order_uplift(facts(spark, data_dir))


def approx_popular_underperformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular but below-average listings with a sketched vote threshold."""
    return analytics.approx_popular_underperformers(stage(spark, facts(spark, data_dir), "facts"))
