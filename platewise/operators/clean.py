"""Cleaning raw listing deliveries into typed, de-duplicated, zone-tagged rows.

The order of the steps matters and is kept: values are parsed first, rows
equal in every column are then kept once, the zone and primary cuisine are
added, and only then are the free-text columns dropped.  Parsing first makes
``4.1/5`` and ``4.1 /5`` one row; dropping the text last keeps rows that
differed only in, say, ``phone``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.parsing import (
    parse_cost,
    parse_flag,
    parse_numeral,
    parse_rating,
    primary_cuisine,
    strip_whitespace,
)
from platewise.schemas import CLEANED_COLUMNS, DROPPED_TEXT_COLUMNS, RAW_COLUMNS

OTHER_ZONE = "Other"
DIGEST_COLUMN = "_text_digest"

# Parsed column order: the raw order with the cost renamed in place.
PARSED_COLUMNS = [c if c != "approx_cost" else "approx_cost_for_two" for c in RAW_COLUMNS]


def parse_listing_values(raw: DataFrame) -> DataFrame:
    """Parse rating, cost and the two flags of a raw delivery in place.

    The cost column is renamed ``approx_cost_for_two``; all other columns keep
    their raw text.  The rating and cost texts are stripped in one projection
    and parsed in the next, so each stripped text is computed once per row.
    """
    stripped = raw.select(
        *RAW_COLUMNS,
        strip_whitespace(F.replace(F.col("rate"), F.lit("/5"), F.lit(""))).alias("_rate_text"),
        strip_whitespace(F.replace(F.col("approx_cost"), F.lit(","), F.lit(""))).alias("_cost_text"),
    )
    return stripped.select(
        *[
            parse_numeral("_rate_text").alias("rate") if c == "rate"
            else parse_numeral("_cost_text").alias("approx_cost_for_two") if c == "approx_cost"
            else parse_flag(c).alias(c) if c in ("online_order", "book_table")
            else F.col(c)
            for c in RAW_COLUMNS
        ]
    )


def dedupe_listings(raw: DataFrame) -> DataFrame:
    """Parsed listings with rows equal in all 17 columns kept once."""
    return parse_listing_values(raw).dropDuplicates()


def text_digest(columns: list[str]) -> F.Column:
    """SHA-256 of the given columns, distinguishing null from any text.

    Each value is encoded as ``<length>:<text>`` and a null as ``-``; the
    concatenation of these codes is unambiguous, so two rows get the same
    digest exactly when the columns are equal (up to SHA-256 collisions).
    De-duplication can then compare 32 bytes instead of shuffling review
    text that is dropped right after.
    """
    codes = []
    for c in columns:
        text = F.col(c).cast("string")
        codes.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*codes), 256))


def dropped_text_key() -> F.Column:
    """A compact stand-in for the four free-text columns in de-duplication.

    The short columns (phone, liked dishes) are kept as they are; the long
    ones (review list, menu) are replaced by their SHA-256, which is null for
    null text.  Two rows get equal keys exactly when the four columns are
    equal (up to SHA-256 collisions), so de-duplication shuffles a few dozen
    bytes instead of the review text that is dropped right after.
    """
    return F.struct(
        F.col("phone"),
        F.col("dish_liked"),
        F.unhex(F.sha2(F.col("reviews_list"), 256)).alias("reviews_sha256"),
        F.unhex(F.sha2(F.col("menu_item"), 256)).alias("menu_sha256"),
    )


def assign_zone(df: DataFrame, zone_lookup: DataFrame, location_col: str = "location") -> DataFrame:
    """Add ``zone``: the lookup's zone for an exact key match, else ``Other``.

    Matching is exact (case, spaces, commas and accents matter); a null or
    unknown location gets ``Other``.  The lookup's keys must be unique; it is
    broadcast once its size has been checked.
    """
    lookup = zone_lookup.select(
        F.col("location").alias("_zone_key"), F.col("zone").alias("_zone")
    )
    joined = df.join(
        lookup, F.col(location_col) == F.col("_zone_key"), "left"
    )
    return joined.withColumn("zone", F.coalesce(F.col("_zone"), F.lit(OTHER_ZONE))).drop(
        "_zone_key", "_zone"
    )


def clean_listings(raw: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Typed, de-duplicated, zone-tagged listings (the cleaned table)."""
    kept = [c for c in PARSED_COLUMNS if c not in DROPPED_TEXT_COLUMNS]
    parsed = parse_listing_values(raw).select(*kept, dropped_text_key().alias(DIGEST_COLUMN))
    return finish_cleaning(parsed.dropDuplicates(), zone_lookup)


def tidy_columns(df: DataFrame) -> DataFrame:
    """Rename the raw cost column to ``approx_cost_for_two`` and drop the
    free-text columns (phone, reviews, menu, liked dishes) where present."""
    if "approx_cost" in df.columns and "approx_cost_for_two" not in df.columns:
        df = df.withColumnRenamed("approx_cost", "approx_cost_for_two")
    return df.drop(*[c for c in DROPPED_TEXT_COLUMNS if c in df.columns])


def finish_cleaning(distinct_rows: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Zone, primary cuisine and the final columns of de-duplicated parsed rows.

    ``distinct_rows`` holds parsed rows already kept once each; it may carry
    the dropped text columns or their digest.
    """
    zoned = assign_zone(distinct_rows, zone_lookup)
    out = tidy_columns(zoned.withColumn("primary_cuisine", primary_cuisine("cuisines")))
    return out.select(*CLEANED_COLUMNS)


# --- reports over single raw columns -------------------------------------------------


def rating_parse_table(raw: DataFrame) -> DataFrame:
    """Each distinct raw rating text (null included) with its parsed value."""
    return raw.select("rate").distinct().select("rate", parse_rating("rate").alias("rating"))


def cost_parse_table(raw: DataFrame) -> DataFrame:
    """Each distinct raw cost text (null included) with its parsed value."""
    return (
        raw.select(F.col("approx_cost").alias("raw_cost"))
        .distinct()
        .select("raw_cost", parse_cost("raw_cost").alias("approx_cost_for_two"))
    )


def flag_parse_table(raw: DataFrame, columns: tuple[str, ...] = ("online_order", "book_table")) -> DataFrame:
    """Each distinct (column, raw text) of the flag columns with its boolean."""
    stacked = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
        ).alias("v")
    ).select("v.column_name", "v.raw_value")
    return stacked.distinct().withColumn("flag", parse_flag("raw_value"))


def zone_assignment_table(raw: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Each distinct raw location (null included) with its zone."""
    return assign_zone(raw.select("location").distinct(), zone_lookup).select("location", "zone")


def primary_cuisine_table(raw: DataFrame) -> DataFrame:
    """Each distinct raw cuisine list (null included) with its first item."""
    return raw.select("cuisines").distinct().withColumn("primary_cuisine", primary_cuisine("cuisines"))


# --- reports over the cleaned table ----------------------------------------------------


def unmapped_locations(cleaned: DataFrame) -> DataFrame:
    """Non-null locations that found no zone, with their cleaned row counts."""
    return (
        cleaned.filter(F.col("location").isNotNull() & (F.col("zone") == OTHER_ZONE))
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("location").asc())
    )


def zone_distribution(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows per zone; null and unknown locations are in ``Other``."""
    return (
        cleaned.groupBy("zone")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("zone").asc())
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Null count of every column that has any, largest first, in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = counts.unpivot([], df.columns, "column_name", "null_count")
    return (
        stacked.filter(F.col("null_count") > 0)
        .orderBy(F.col("null_count").desc(), F.col("column_name").asc())
    )
