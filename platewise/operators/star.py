"""The listing warehouse: four dimensions and one fact table.

Dimensions hold the distinct natural keys of the cleaned listings with dense
surrogate ids; the fact holds one row per cleaned listing that has a location
and a name, keyed to the dimensions.  ``listing_facts`` gives the same facts
with their members' natural keys directly from the cleaned rows, which is
what the reports read: it needs no join back to the dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.parsing import empty_as_null
from platewise.operators.common import assign_surrogate_keys, number_stored_rows, store
from platewise.schemas import (
    DIMENSION_TABLES,
    FACT_TABLE,
    LISTING_FACT_COLUMNS,
    WAREHOUSE_SCHEMAS,
)

# Largest magnitude a decimal(3,1) rating can hold.
RATING_LIMIT = 99.9
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Natural key column of each dimension, and the fact column holding its id.
NATURAL_KEYS = {
    "dim_location": ("neighbourhood", "location_id"),
    "dim_restaurant": ("name", "restaurant_id"),
    "dim_cuisine": ("cuisine_name", "cuisine_id"),
    "dim_restaurant_type": ("type_name", "rest_type_id"),
}


def fact_rating(rate: Column) -> Column:
    """Rating as stored: rounded to one decimal, halves away from zero."""
    return F.round(rate, 1)


def fact_cost(cost: Column) -> Column:
    """Cost as stored: rounded to an integer, halves to even."""
    return F.bround(cost, 0)


# --- members -----------------------------------------------------------------------


def location_members(cleaned: DataFrame) -> DataFrame:
    """Distinct non-null locations with their zone, as ``neighbourhood``."""
    return (
        cleaned.filter(F.col("location").isNotNull())
        .select(F.col("location").alias("neighbourhood"), "zone")
        .distinct()
    )


def restaurant_members(cleaned: DataFrame) -> DataFrame:
    """Distinct names; a null name is a member too (and a violation)."""
    return cleaned.select("name").distinct()


def cuisine_members(cleaned: DataFrame) -> DataFrame:
    """Distinct primary cuisines, empty text counting as null, nulls left out."""
    return (
        cleaned.select(empty_as_null("primary_cuisine").alias("cuisine_name"))
        .filter(F.col("cuisine_name").isNotNull())
        .distinct()
    )


def type_members(cleaned: DataFrame) -> DataFrame:
    """Distinct non-null whole type strings (``Cafe, Bakery`` is one member)."""
    return (
        cleaned.select(F.col("rest_type").alias("type_name"))
        .filter(F.col("type_name").isNotNull())
        .distinct()
    )


def dim_location(cleaned: DataFrame, buckets: int | None = None) -> DataFrame:
    return assign_surrogate_keys(
        location_members(cleaned), ["neighbourhood"], "location_id", buckets=buckets
    ).select("location_id", "neighbourhood", "zone")


def dim_restaurant(cleaned: DataFrame, buckets: int | None = None) -> DataFrame:
    return assign_surrogate_keys(
        restaurant_members(cleaned), ["name"], "restaurant_id", buckets=buckets
    ).select("restaurant_id", "name")


def dim_cuisine(cleaned: DataFrame, buckets: int | None = None) -> DataFrame:
    return assign_surrogate_keys(
        cuisine_members(cleaned), ["cuisine_name"], "cuisine_id", buckets=buckets
    ).select("cuisine_id", "cuisine_name", F.lit(None).cast("string").alias("cuisine_category"))


def dim_restaurant_type(cleaned: DataFrame, buckets: int | None = None) -> DataFrame:
    return assign_surrogate_keys(
        type_members(cleaned), ["type_name"], "rest_type_id", buckets=buckets
    ).select("rest_type_id", "type_name")


# --- facts -------------------------------------------------------------------------


def _fact_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows that become facts, with natural keys and wide values."""
    return cleaned.filter(F.col("location").isNotNull() & F.col("name").isNotNull()).select(
        "name",
        F.col("location").alias("neighbourhood"),
        "zone",
        empty_as_null("primary_cuisine").alias("cuisine_name"),
        F.col("rest_type").alias("type_name"),
        fact_rating(F.col("rate")).alias("rating"),
        "votes",
        fact_cost(F.col("approx_cost_for_two")).alias("avg_cost_for_two"),
        F.col("online_order").alias("online_order_flag"),
        F.col("book_table").alias("book_table_flag"),
    )


def narrow_listing_values(df: DataFrame) -> DataFrame:
    """Cast rating and cost to the warehouse types (decimal(3,1), int)."""
    return df.withColumns(
        {
            "rating": F.col("rating").try_cast("decimal(3,1)"),
            "avg_cost_for_two": F.col("avg_cost_for_two").try_cast("int"),
        }
    )


def listing_facts(cleaned: DataFrame) -> DataFrame:
    """Facts with their members' natural keys, straight from cleaned rows.

    Equal to joining ``fact_restaurant_performance`` to the four dimensions,
    without the joins: name, neighbourhood, zone, cuisine_name, type_name,
    rating, votes, avg_cost_for_two and the two flags.
    """
    return narrow_listing_values(_fact_rows(cleaned)).select(*LISTING_FACT_COLUMNS)


@dataclass
class Star:
    """The five warehouse tables as DataFrames.

    ``fact`` keeps rating and cost unnarrowed (double) so validation can see
    values that would not fit; ``tables()`` gives the stored types.
    """

    dim_location: DataFrame
    dim_restaurant: DataFrame
    dim_cuisine: DataFrame
    dim_restaurant_type: DataFrame
    fact: DataFrame

    def dimensions(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in DIMENSION_TABLES}

    def tables(self) -> dict[str, DataFrame]:
        """All five tables with the warehouse column types."""
        out = {}
        for name, df in self.dimensions().items():
            schema = WAREHOUSE_SCHEMAS[name]
            out[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        fact_schema = WAREHOUSE_SCHEMAS[FACT_TABLE]
        out[FACT_TABLE] = narrow_listing_values(self.fact).select(
            *[F.col(f.name).cast(f.dataType) for f in fact_schema.fields]
        )
        return out

    def listing_view(self) -> DataFrame:
        """Facts joined to their members, in the columns of ``listing_facts``."""
        f = narrow_listing_values(self.fact)
        joined = (
            f.join(self.dim_location, "location_id", "left")
            .join(self.dim_restaurant, "restaurant_id", "left")
            .join(self.dim_cuisine.drop("cuisine_category"), "cuisine_id", "left")
            .join(self.dim_restaurant_type, "rest_type_id", "left")
        )
        return joined.select(*LISTING_FACT_COLUMNS)

    def register_views(self) -> None:
        """Register the five tables as temporary views for ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def attach_member_ids(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Replace natural keys by the ids of the members carrying them.

    Location and restaurant are inner joins (every fact has both, and every
    member exists); cuisine and type are left joins, so a fact without one
    keeps a null id.  The join strategy is left to the adaptive planner, which
    broadcasts dimensions that turn out small and splits skewed keys otherwise.
    """
    loc = dims["dim_location"].select("location_id", F.col("neighbourhood").alias("_loc"))
    rest = dims["dim_restaurant"].select("restaurant_id", F.col("name").alias("_name"))
    cui = dims["dim_cuisine"].select("cuisine_id", F.col("cuisine_name").alias("_cui"))
    typ = dims["dim_restaurant_type"].select("rest_type_id", F.col("type_name").alias("_typ"))
    return (
        rows.join(loc, rows["neighbourhood"] == loc["_loc"], "inner")
        .join(rest, rows["name"] == rest["_name"], "inner")
        .join(cui, rows["cuisine_name"] == cui["_cui"], "left")
        .join(typ, rows["type_name"] == typ["_typ"], "left")
        .drop("_loc", "_name", "_cui", "_typ")
    )


FACT_VALUE_COLUMNS = [
    "restaurant_id",
    "location_id",
    "cuisine_id",
    "rest_type_id",
    "rating",
    "votes",
    "avg_cost_for_two",
    "online_order_flag",
    "book_table_flag",
]


def build_fact(cleaned: DataFrame, dims: dict[str, DataFrame], folder: str, first_id: int = 1) -> DataFrame:
    """Fact rows keyed to ``dims``, stored at ``folder`` and numbered from ``first_id``.

    Rating and cost stay unnarrowed doubles.  The rows are stored without ids;
    their place in the files numbers them.
    """
    keyed = attach_member_ids(_fact_rows(cleaned), dims).select(*FACT_VALUE_COLUMNS)
    return number_stored_rows(store(keyed, folder), "id", first_id).select("id", *FACT_VALUE_COLUMNS)


def build_star(cleaned: DataFrame, folder: str) -> Star:
    """Dimensions and fact of one cleaned delivery, ids from 1, stored under ``folder``.

    The dimensions are stored first, so the fact's plan reads four stored
    tables of known size instead of embedding their plans.
    """
    members = {
        "dim_location": dim_location,
        "dim_restaurant": dim_restaurant,
        "dim_cuisine": dim_cuisine,
        "dim_restaurant_type": dim_restaurant_type,
    }
    dims = {name: store(build(cleaned), f"{folder}/{name}") for name, build in members.items()}
    return Star(fact=build_fact(cleaned, dims, f"{folder}/{FACT_TABLE}"), **dims)


# --- validation --------------------------------------------------------------------

# Maximum lengths in characters of the warehouse's text columns.
MAX_LENGTHS = {
    "dim_location": {"neighbourhood": 100, "zone": 50},
    "dim_restaurant": {"name": 255},
    "dim_cuisine": {"cuisine_name": 100, "cuisine_category": 50},
    "dim_restaurant_type": {"type_name": 100},
}
NOT_NULL = {
    "dim_location": ["neighbourhood", "zone"],
    "dim_restaurant": ["name"],
    "dim_cuisine": ["cuisine_name"],
    "dim_restaurant_type": ["type_name"],
}
ID_COLUMNS = {
    "dim_location": "location_id",
    "dim_restaurant": "restaurant_id",
    "dim_cuisine": "cuisine_id",
    "dim_restaurant_type": "rest_type_id",
    FACT_TABLE: "id",
}


def _violation_rows(table: str, checks: list[tuple[str, str | None, Column]], df: DataFrame) -> DataFrame:
    """One aggregate pass over ``df`` giving (table, rule, column, violations)."""
    agg = df.agg(*[expr.cast("long").alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(rule).alias("rule"),
                    F.lit(column).cast("string").alias("column_name"),
                    F.col(f"c{i}").alias("violations"),
                )
                for i, (rule, column, _) in enumerate(checks)
            ]
        )
    )
    return agg.select(stacked.alias("v")).select("v.*")


def _key_violations(id_col: str) -> Column:
    """Rows with a null id plus rows beyond the first of each repeated id."""
    return F.count(F.lit(1)) - F.count_distinct(F.col(id_col))


def constraint_violations(star: Star) -> DataFrame:
    """Breaches of keys, NOT NULL, lengths and ranges, zeros included.

    One row per (table_name, rule, column_name).  Each table is checked in a
    single aggregate pass; the fact's foreign keys are checked in the same
    pass after left joins against the dimension ids.
    """
    parts = []
    for table in DIMENSION_TABLES:
        df = getattr(star, table)
        id_col = ID_COLUMNS[table]
        checks = [("primary_key", id_col, _key_violations(id_col))]
        checks += [("not_null", c, F.count_if(F.col(c).isNull())) for c in NOT_NULL[table]]
        checks += [
            ("max_length", c, F.count_if(F.char_length(F.col(c)) > n))
            for c, n in MAX_LENGTHS[table].items()
        ]
        parts.append(_violation_rows(table, checks, df))
    marked = star.fact
    fk_checks = []
    for dim, (_, id_col) in NATURAL_KEYS.items():
        members = getattr(star, dim).select(F.col(id_col).alias(f"_m_{id_col}")).distinct()
        members = members.withColumn(f"_hit_{id_col}", F.lit(True))
        marked = marked.join(members, marked[id_col] == members[f"_m_{id_col}"], "left")
        fk_checks.append(
            ("foreign_key", id_col,
             F.count_if(F.col(id_col).isNotNull() & F.col(f"_hit_{id_col}").isNull()))
        )
    range_checks = [
        ("range", "rating", F.count_if(F.abs(fact_rating(F.col("rating"))) > RATING_LIMIT)),
        ("range", "votes", F.count_if((F.col("votes") < INT_MIN) | (F.col("votes") > INT_MAX))),
        ("range", "avg_cost_for_two",
         F.count_if((F.col("avg_cost_for_two") < INT_MIN) | (F.col("avg_cost_for_two") > INT_MAX))),
    ]
    key_check = [("primary_key", "id", _key_violations("id"))]
    parts.append(_violation_rows(FACT_TABLE, key_check + fk_checks + range_checks, marked))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ConstraintViolation(RuntimeError):
    """Raised when a star fails validation; nothing has been written."""
