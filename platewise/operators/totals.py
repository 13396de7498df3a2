"""Totals per member, from which five of the reports follow.

Totals of several loads add up, so a stored row per load and member spares
the reports reading all facts again: top neighbourhoods, cuisine rankings,
online-order impact, type performance and the zone market gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.operators import analytics

GROUPINGS = ["neighbourhood", "zone", "cuisine_name", "type_name", "online_order_flag"]
SUMS = ["listings", "rating_sum", "votes_count", "votes_sum", "cost_count", "cost_sum", "online_count",
        "priced_rating_sum"]
_RATINGS = ("rating_sum", "priced_rating_sum")


def report_totals(facts: DataFrame) -> DataFrame:
    """Sums and counts of rated facts, per grouping and member.

    A fact counts once in each grouping for which it has a member; the order
    flag's members are ``true``, ``false`` and ``none``.
    """
    flag = F.coalesce(F.col("online_order_flag").cast("string"), F.lit("none"))
    members = F.array(*(
        F.struct(F.lit(g).alias("grouping"), (flag if g == "online_order_flag" else F.col(g)).alias("member"))
        for g in GROUPINGS))
    values = analytics.rated(facts).select(
        F.explode(members).alias("at"), "rating", "votes", "avg_cost_for_two", "online_order_flag")
    priced = F.when(F.col("avg_cost_for_two").isNotNull(), F.col("rating"))
    return values.select("at.*", *values.columns[1:]).filter("member IS NOT NULL").groupBy("grouping", "member").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("rating").cast("decimal(20,1)").alias("rating_sum"),
        F.count("votes").alias("votes_count"),
        F.coalesce(F.sum(F.col("votes").cast("long")), F.lit(0)).cast("long").alias("votes_sum"),
        F.count("avg_cost_for_two").alias("cost_count"),
        F.coalesce(F.sum(F.col("avg_cost_for_two").cast("long")), F.lit(0)).cast("long").alias("cost_sum"),
        F.count_if("online_order_flag").alias("online_count"),
        F.coalesce(F.sum(priced), F.lit(0)).cast("decimal(20,1)").alias("priced_rating_sum"),
    )


def added_up(totals: DataFrame) -> DataFrame:
    """Totals of several loads as those of one."""
    return totals.groupBy("grouping", "member").agg(
        *(F.sum(c).cast("decimal(20,1)" if c in _RATINGS else "long").alias(c) for c in SUMS))


def _mean(total: str, count: str) -> Column:
    """An exact mean with 17 decimal places, null for no values."""
    count_ = F.when(F.col(count) > 0, F.col(count)).cast("decimal(12,0)")
    return F.col(total).cast("decimal(24,4)") / count_


def _rounded(total: str, count: str, places: int) -> Column:
    return F.round(_mean(total, count), places).cast("double")


def _members(totals: DataFrame, grouping: str) -> DataFrame:
    votes = F.when(F.col("votes_count") > 0, F.col("votes_sum"))
    return totals.filter(F.col("grouping") == grouping).select(
        F.col("member").alias(grouping), *SUMS, votes.alias("total_votes"))


def top_neighbourhoods(totals: DataFrame, dim_location: DataFrame) -> DataFrame:
    zones = dim_location.select("neighbourhood", "zone")
    return analytics.best_neighbourhoods(_members(totals, "neighbourhood").join(zones, "neighbourhood").select(
        "neighbourhood", "zone", _rounded("rating_sum", "listings", 2).alias("avg_rating"),
        F.col("listings").alias("total_restaurants"), "total_votes"))


def cuisine_rankings(totals: DataFrame) -> DataFrame:
    return analytics.ranked_cuisines(_members(totals, "cuisine_name").select(
        "cuisine_name", F.col("listings").alias("restaurant_count"), "total_votes",
        _mean("rating_sum", "listings").alias("_mean")))


def online_order_impact(totals: DataFrame) -> DataFrame:
    flags = _members(totals, "online_order_flag").withColumn(
        "online_order_flag", F.col("online_order_flag").try_cast("boolean"))
    return analytics.labelled_order_types(flags.select(
        "online_order_flag", F.col("listings").alias("total_restaurants"),
        _rounded("rating_sum", "listings", 2).alias("avg_rating"),
        _rounded("votes_sum", "votes_count", 0).alias("avg_votes"),
        _rounded("cost_sum", "cost_count", 0).alias("avg_cost_inr")))


def type_performance(totals: DataFrame) -> DataFrame:
    return analytics.ranked_types(_members(totals, "type_name").select(
        "type_name", F.col("listings").alias("restaurant_count"),
        _rounded("rating_sum", "listings", 2).alias("avg_rating"),
        _rounded("votes_sum", "votes_count", 0).alias("avg_votes"),
        _rounded("cost_sum", "cost_count", 0).alias("avg_cost"),
        F.col("online_count").alias("online_order_count")))


def zone_market_gap(totals: DataFrame) -> DataFrame:
    zones = _members(totals, "zone").filter("cost_count > 0")
    city = zones.agg(*(F.sum(c).alias(c) for c in ("priced_rating_sum", "cost_sum", "cost_count")))
    means = _mean("priced_rating_sum", "cost_count"), _mean("cost_sum", "cost_count")
    return analytics.compared_zones(
        zones.select("zone", means[0].alias("_zone_rating"), means[1].alias("_zone_cost"),
                     F.col("cost_count").alias("restaurant_count")),
        city.select(means[0].alias("_city_rating"), means[1].alias("_city_cost")))
