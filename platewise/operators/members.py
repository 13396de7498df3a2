"""Keeping rows that break the warehouse's rules, and double spellings, out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.parsing import WHITESPACE_CLASS, empty_as_null, strip_whitespace
from platewise.operators.clean import assign_zone
from platewise.operators.star import INT_MAX, INT_MIN, MAX_LENGTHS, RATING_LIMIT, fact_cost, fact_rating
from platewise.schemas import CLEANED_COLUMNS

# The cleaned column that holds the members of each dimension.
MEMBER_COLUMNS = {
    "dim_location": "location",
    "dim_restaurant": "name",
    "dim_cuisine": "primary_cuisine",
    "dim_restaurant_type": "rest_type",
}


def row_faults() -> dict[str, Column]:
    """Conditions under which a cleaned row cannot be stored, by the column at fault."""

    def too_long(column: str, table: str, stored: str) -> Column:
        return F.char_length(column) > MAX_LENGTHS[table][stored]

    return {
        "name": F.col("name").isNull() | too_long("name", "dim_restaurant", "name"),
        "location": too_long("location", "dim_location", "neighbourhood"),
        "primary_cuisine": too_long("primary_cuisine", "dim_cuisine", "cuisine_name"),
        "rest_type": too_long("rest_type", "dim_restaurant_type", "type_name"),
        "zone": too_long("zone", "dim_location", "zone"),
        "rate": F.abs(fact_rating(F.col("rate"))) > RATING_LIMIT,
        "approx_cost_for_two": ~fact_cost(F.col("approx_cost_for_two")).between(INT_MIN, INT_MAX),
    }


def with_faults(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with ``faults``: the columns that keep them out of the warehouse."""
    found = F.array(*[F.when(fault, F.lit(name)) for name, fault in row_faults().items()])
    return cleaned.withColumn("faults", F.array_compact(found))


def fault_counts(set_aside: DataFrame) -> DataFrame:
    """(column_name, row_count): rows set aside in ``all``, then by column, zeros included."""
    counts = set_aside.agg(F.count(F.lit(1)).alias("all"), *[
        F.count_if(F.array_contains("faults", name)).alias(name) for name in row_faults()])
    return counts.unpivot([], counts.columns, "column_name", "row_count")


def _plain(text: str) -> Column:
    """A member without what tells spellings apart: case and the amount of white space."""
    return F.lower(F.regexp_replace(strip_whitespace(text), f"{WHITESPACE_CLASS}+", " "))


def double_spellings(cleaned: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Members that give way to another spelling: dimension, member, kept_member, n_rows.

    Spellings are the same but for case and white space.  A neighbourhood is
    spelt as in ``zone_lookup``, if it is there; otherwise the spelling in most
    rows stays, of several the smallest.
    """
    named = F.explode(F.array(*[
        F.struct(F.lit(table).alias("dimension"),
                 (empty_as_null(c) if table == "dim_cuisine" else F.col(c)).alias("member"))
        for table, c in MEMBER_COLUMNS.items()]))
    members = cleaned.select(named.alias("m")).select("m.*").filter("member IS NOT NULL").groupBy(
        "dimension", "member").agg(F.count(F.lit(1)).alias("n_rows"))
    known = zone_lookup.select(F.lit("dim_location").alias("dimension"), F.col("location").alias("member"),
                               F.lit(0).cast("long").alias("n_rows"), F.lit(1).alias("known"))
    spellings = members.withColumn("known", F.lit(0)).unionByName(known).groupBy("dimension", "member").agg(
        F.sum("n_rows").alias("n_rows"), F.max("known").alias("known")).withColumn("plain", _plain("member"))
    kept = spellings.groupBy("dimension", "plain").agg(
        F.min(F.struct(-F.col("known"), -F.col("n_rows"), "member")).getField("member").alias("kept_member"))
    return spellings.filter("n_rows > 0").join(kept, ["dimension", "plain"]).filter("member != kept_member").select(
        "dimension", "member", "kept_member", "n_rows")


def respelt(cleaned: DataFrame, spellings: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Cleaned rows with the kept spellings, and the zones that belong to them."""
    out = cleaned.drop("zone")
    for table, column in MEMBER_COLUMNS.items():
        changed = spellings.filter(F.col("dimension") == table).select(F.col("member").alias(column), "kept_member")
        out = out.join(changed, column, "left").withColumn(column, F.coalesce("kept_member", column)).drop("kept_member")
    return assign_zone(out, zone_lookup).select(*CLEANED_COLUMNS)
