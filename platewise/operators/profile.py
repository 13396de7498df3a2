"""Profiling a raw delivery: shape, types, nulls, frequencies and repeats.

Each report is a DataFrame.  Column-wise reports are computed in one
aggregate pass and unpivoted, so a wide table is scanned once, not once per
column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.parsing import primary_cuisine
from platewise.operators.clean import text_digest


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column in table order: name, type, row and column counts."""
    n_columns = len(df.columns)
    described = df.sparkSession.createDataFrame(
        [(i, name, dtype) for i, (name, dtype) in enumerate(df.dtypes)],
        "position int, column_name string, data_type string",
    )
    rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        described.crossJoin(rows)
        .select(
            "position", "column_name", "data_type", "n_rows",
            F.lit(n_columns).cast("int").alias("n_columns"),
        )
        .orderBy("position")
        .drop("position")
    )


def ratio_half_even(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` for integers ``numerator >= 0`` and
    ``denominator > 0``, rounded half to even with exact integer arithmetic."""
    scaled = numerator.cast("long") * (10**places)
    den = denominator.cast("long")
    rem = F.pmod(scaled, den)
    q = (scaled - rem) / den
    up = (rem * 2 > den) | ((rem * 2 == den) & (F.pmod(q.cast("long"), F.lit(2)) == 1))
    return ((q + F.when(up, 1).otherwise(0)) / (10**places)).cast("double")


def null_report(df: DataFrame) -> DataFrame:
    """Null count and share (percent, one decimal, halves to even) of every
    column that has a null, largest first."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )
    stacked = counts.unpivot(["_rows"], df.columns, "column_name", "null_count")
    pct = ratio_half_even(F.col("null_count") * 100, F.col("_rows"), 1)
    return (
        stacked.filter(F.col("null_count") > 0)
        .select("column_name", F.col("null_count").cast("long"), pct.alias("null_pct"))
        .orderBy(F.col("null_count").desc(), F.col("column_name").asc())
    )


# Columns profiled by ``raw_value_counts`` and how many values each keeps.
VALUE_COUNT_LIMITS = {"rate": 20, "approx_cost": 15, "rest_type": None}


def value_counts(df: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """Frequencies of one column, null counted as a value, most frequent first
    (ties by value, null last), numbered from 1 and cut at ``limit``.

    With a limit, a distributed top-``limit`` runs first and only those rows
    are numbered; without one, the numbering window sees one row per
    distinct value (a categorical column's vocabulary), never the raw rows.
    """
    counted = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col(column).asc_nulls_last()]
    if limit is not None:
        counted = counted.orderBy(*order).limit(limit)
    return counted.select(
        F.lit(column).alias("column_name"),
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        F.col(column).cast("string").alias("value"),
        "count",
    )


def raw_value_counts(df: DataFrame, limits: dict[str, int | None] | None = None) -> DataFrame:
    """The frequency reports of several columns stacked into one table."""
    limits = limits or VALUE_COUNT_LIMITS
    parts = [value_counts(df, c, n) for c, n in limits.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("column_name", "position")


def distinct_values(df: DataFrame, column: str = "location") -> DataFrame:
    """Distinct non-null values in code-point order, with their number."""
    values = df.select(column).filter(F.col(column).isNotNull()).distinct()
    total = values.agg(F.count(F.lit(1)).alias("n_values"))
    return values.crossJoin(F.broadcast(total)).orderBy(column)


def top_primary_cuisines(df: DataFrame, limit: int = 20) -> DataFrame:
    """The most frequent first-listed cuisines over all rows, nulls excluded
    (empty text counts as a value); ties by cuisine."""
    return (
        df.filter(F.col("cuisines").isNotNull())
        .select(primary_cuisine("cuisines").alias("primary_cuisine"))
        .groupBy("primary_cuisine")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("primary_cuisine").asc())
        .limit(limit)
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row in every column (nulls equal).

    Rows are grouped by a SHA-256 digest of all their columns, so the shuffle
    moves 32 bytes per distinct row rather than the full review text.
    """
    per_row = df.groupBy(text_digest(df.columns).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicates"))


__all__ = [
    "distinct_values",
    "duplicate_count",
    "null_report",
    "raw_value_counts",
    "ratio_half_even",
    "table_shape",
    "top_primary_cuisines",
    "value_counts",
]
