"""Reference SQL (DuckDB dialect) for the accounting and refresh jobs in ``jobs``."""

from __future__ import annotations

from platewise.functions.parsing import WHITESPACE_CLASS
from platewise.plans.reports_sql import (
    _mean_t,
    cleaned_listings_sql,
    listing_facts_sql,
)

_CLEANED = cleaned_listings_sql("listings_raw")
_LATER_CLEANED = cleaned_listings_sql("listing_refresh")

LOAD_RECONCILIATION_SQL = f"""
WITH c AS ({_CLEANED}),
m AS (
  SELECT 'raw_rows' AS measure, (SELECT count(*) FROM listings_raw) AS value
  UNION ALL SELECT 'duplicate_rows', (SELECT count(*) FROM listings_raw)
                   - (SELECT count(*) FROM (SELECT DISTINCT * FROM listings_raw) d)
  UNION ALL SELECT 'cleaned_rows', (SELECT count(*) FROM c)
  UNION ALL SELECT 'null_location_rows', (SELECT count(*) FROM c WHERE location IS NULL)
  UNION ALL SELECT 'null_name_rows', (SELECT count(*) FROM c WHERE location IS NOT NULL AND name IS NULL)
  UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM c WHERE location IS NOT NULL AND name IS NOT NULL)
  UNION ALL SELECT 'rated_fact_rows',
                   (SELECT count(*) FROM c WHERE location IS NOT NULL AND name IS NOT NULL AND rate IS NOT NULL)
  UNION ALL SELECT 'unmapped_rows', (SELECT count(*) FROM c WHERE location IS NOT NULL AND zone = 'Other')
  UNION ALL SELECT 'dim_location_rows', (SELECT count(DISTINCT location) FROM c)
  UNION ALL SELECT 'dim_restaurant_rows', (SELECT count(*) FROM (SELECT DISTINCT name FROM c) n)
  UNION ALL SELECT 'dim_cuisine_rows', (SELECT count(DISTINCT nullif(primary_cuisine, '')) FROM c)
  UNION ALL SELECT 'dim_restaurant_type_rows', (SELECT count(DISTINCT rest_type) FROM c))
SELECT measure, CAST(value AS BIGINT) AS value FROM m
"""


def _members(cleaned: str) -> str:
    return f"""
  SELECT 'dim_location' AS dimension, location AS member FROM ({cleaned}) a WHERE location IS NOT NULL
  UNION SELECT 'dim_restaurant', name FROM ({cleaned}) b
  UNION SELECT 'dim_cuisine', nullif(primary_cuisine, '') FROM ({cleaned}) c
        WHERE nullif(primary_cuisine, '') IS NOT NULL
  UNION SELECT 'dim_restaurant_type', rest_type FROM ({cleaned}) d WHERE rest_type IS NOT NULL
"""


REFRESH_MEMBER_CHANGES_SQL = f"""
WITH old AS ({_members(_CLEANED)}),
new AS ({_members(_LATER_CLEANED)}),
added AS (SELECT * FROM new n WHERE NOT EXISTS (
            SELECT 1 FROM old o WHERE o.dimension = n.dimension AND o.member IS NOT DISTINCT FROM n.member)),
f AS ({listing_facts_sql("listing_refresh")}),
carried AS (
  SELECT 'dim_location' AS dimension, neighbourhood AS member, count(*) AS n FROM f GROUP BY 2
  UNION ALL SELECT 'dim_restaurant', name, count(*) FROM f GROUP BY 2
  UNION ALL SELECT 'dim_cuisine', cuisine_name, count(*) FROM f GROUP BY 2
  UNION ALL SELECT 'dim_restaurant_type', type_name, count(*) FROM f GROUP BY 2)
SELECT a.dimension, a.member, CAST(coalesce(c.n, 0) AS BIGINT) AS n_facts
FROM added a LEFT JOIN carried c ON a.dimension = c.dimension AND a.member IS NOT DISTINCT FROM c.member
ORDER BY a.dimension, a.member
"""

TOP_NEIGHBOURHOODS_AFTER_REFRESH_SQL = f"""
WITH f AS ({listing_facts_sql("listings_raw")} UNION ALL {listing_facts_sql("listing_refresh")}),
g AS (
  SELECT neighbourhood, zone, {_mean_t('sum(rating_t)', 'count(*)')} AS avg_rating,
         count(*) AS total_restaurants, CAST(sum(votes) AS BIGINT) AS total_votes
  FROM f WHERE rating IS NOT NULL GROUP BY neighbourhood, zone)
SELECT * FROM g WHERE total_restaurants >= 10
ORDER BY avg_rating DESC, neighbourhood ASC LIMIT 10
"""


def _star_counts(tables: list[str]) -> str:
    """Row counts of the five warehouse tables built from the given deliveries,
    each delivery cleaned on its own."""
    cleaned = " UNION ALL ".join(f"SELECT * FROM ({cleaned_listings_sql(t)}) c{i}" for i, t in enumerate(tables))
    return f"""
WITH c AS ({cleaned})
SELECT 'dim_location' AS table_name, CAST(count(DISTINCT location) AS BIGINT) AS row_count FROM c
UNION ALL SELECT 'dim_restaurant', CAST((SELECT count(*) FROM (SELECT DISTINCT name FROM c) n) AS BIGINT)
UNION ALL SELECT 'dim_cuisine', CAST(count(DISTINCT nullif(primary_cuisine, '')) AS BIGINT) FROM c
UNION ALL SELECT 'dim_restaurant_type', CAST(count(DISTINCT rest_type) AS BIGINT) FROM c
UNION ALL SELECT 'fact_restaurant_performance',
          CAST(count(*) FILTER (WHERE location IS NOT NULL AND name IS NOT NULL) AS BIGINT) FROM c
"""


# Row counts after one load of listings_raw (also what a resumed load and a
# streamed load of the same rows end with).
LOAD_STAR_COUNTS_SQL = _star_counts(["listings_raw"])

# Row counts after listing_refresh is appended to a load of listings_raw.
APPEND_STAR_COUNTS_SQL = _star_counts(["listings_raw", "listing_refresh"])

# Violations of the star built from listings_raw.  Its ids are distinct and
# every fact key points at a member by construction, so key rules count 0;
# the other rules are counted over the members and facts.
CONSTRAINT_VIOLATIONS_SQL = f"""
WITH c AS ({_CLEANED}),
loc AS (SELECT DISTINCT location AS neighbourhood, zone FROM c WHERE location IS NOT NULL),
rest AS (SELECT DISTINCT name FROM c),
cui AS (SELECT DISTINCT nullif(primary_cuisine, '') AS cuisine_name FROM c WHERE nullif(primary_cuisine, '') IS NOT NULL),
typ AS (SELECT DISTINCT rest_type AS type_name FROM c WHERE rest_type IS NOT NULL),
f AS (SELECT round(rate, 1) AS rating, votes, round_even(approx_cost_for_two, 0) AS cost
      FROM c WHERE location IS NOT NULL AND name IS NOT NULL),
v AS (
  SELECT 'dim_location' AS table_name, 'not_null' AS rule, 'neighbourhood' AS column_name,
         (SELECT count(*) FROM loc WHERE neighbourhood IS NULL) AS violations
  UNION ALL SELECT 'dim_location', 'not_null', 'zone', (SELECT count(*) FROM loc WHERE zone IS NULL)
  UNION ALL SELECT 'dim_location', 'max_length', 'neighbourhood', (SELECT count(*) FROM loc WHERE length(neighbourhood) > 100)
  UNION ALL SELECT 'dim_location', 'max_length', 'zone', (SELECT count(*) FROM loc WHERE length(zone) > 50)
  UNION ALL SELECT 'dim_location', 'primary_key', 'location_id', 0
  UNION ALL SELECT 'dim_restaurant', 'not_null', 'name', (SELECT count(*) FROM rest WHERE name IS NULL)
  UNION ALL SELECT 'dim_restaurant', 'max_length', 'name', (SELECT count(*) FROM rest WHERE length(name) > 255)
  UNION ALL SELECT 'dim_restaurant', 'primary_key', 'restaurant_id', 0
  UNION ALL SELECT 'dim_cuisine', 'not_null', 'cuisine_name', 0
  UNION ALL SELECT 'dim_cuisine', 'max_length', 'cuisine_name', (SELECT count(*) FROM cui WHERE length(cuisine_name) > 100)
  UNION ALL SELECT 'dim_cuisine', 'max_length', 'cuisine_category', 0
  UNION ALL SELECT 'dim_cuisine', 'primary_key', 'cuisine_id', 0
  UNION ALL SELECT 'dim_restaurant_type', 'not_null', 'type_name', 0
  UNION ALL SELECT 'dim_restaurant_type', 'max_length', 'type_name', (SELECT count(*) FROM typ WHERE length(type_name) > 100)
  UNION ALL SELECT 'dim_restaurant_type', 'primary_key', 'rest_type_id', 0
  UNION ALL SELECT 'fact_restaurant_performance', 'primary_key', 'id', 0
  UNION ALL SELECT 'fact_restaurant_performance', 'foreign_key', 'location_id', 0
  UNION ALL SELECT 'fact_restaurant_performance', 'foreign_key', 'restaurant_id', 0
  UNION ALL SELECT 'fact_restaurant_performance', 'foreign_key', 'cuisine_id', 0
  UNION ALL SELECT 'fact_restaurant_performance', 'foreign_key', 'rest_type_id', 0
  UNION ALL SELECT 'fact_restaurant_performance', 'range', 'rating', (SELECT count(*) FROM f WHERE abs(rating) > 99.9)
  UNION ALL SELECT 'fact_restaurant_performance', 'range', 'votes', 0
  UNION ALL SELECT 'fact_restaurant_performance', 'range', 'avg_cost_for_two',
            (SELECT count(*) FROM f WHERE cost > 2147483647 OR cost < -2147483648))
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM v
"""

_TOKENS = ", ".join(f"'{t}'" for t in ["", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "-nan", "<NA>", "#N/A"])


def _tokens_null(column: str) -> str:
    return f"CASE WHEN {column} IN ({_TOKENS}) THEN NULL ELSE {column} END AS {column}"


_RAW_TEXT = ["url", "address", "name", "online_order", "book_table", "rate", "phone", "location", "rest_type",
             "dish_liked", "cuisines", "approx_cost", "reviews_list", "menu_item", "listed_in_type", "listed_in_city"]

# The raw listings as read back from their CSV export: missing tokens are null.
READ_LISTINGS_CSV_SQL = "SELECT " + ", ".join(
    "votes" if c == "votes" else _tokens_null(c)
    for c in ["url", "address", "name", "online_order", "book_table", "rate", "votes", "phone", "location",
              "rest_type", "dish_liked", "cuisines", "approx_cost", "reviews_list", "menu_item",
              "listed_in_type", "listed_in_city"]
) + " FROM listings_raw"

_CLEAN_TEXT = ["url", "address", "name", "location", "rest_type", "cuisines", "listed_in_type",
               "listed_in_city", "zone", "primary_cuisine"]

# The cleaned listings as read back from their CSV export.
WRITE_CLEAN_CSV_SQL = "SELECT " + ", ".join(
    _tokens_null(c) if c in _CLEAN_TEXT else c
    for c in ["url", "address", "name", "online_order", "book_table", "rate", "votes", "location", "rest_type",
              "cuisines", "approx_cost_for_two", "listed_in_type", "listed_in_city", "zone", "primary_cuisine"]
) + f" FROM ({_CLEANED}) c"

CUISINE_RANKINGS_AFTER_REFRESH_SQL = f"""
WITH f AS ({listing_facts_sql("listings_raw")} UNION ALL {listing_facts_sql("listing_refresh")}),
g AS (
  SELECT cuisine_name, count(*) AS restaurant_count, CAST(sum(votes) AS BIGINT) AS total_votes,
         {_mean_t('sum(rating_t)', 'count(*)')} AS avg_rating,
         CAST(sum(rating_t) AS DOUBLE) / count(*) AS mean_t
  FROM f WHERE rating IS NOT NULL AND cuisine_name IS NOT NULL GROUP BY cuisine_name)
SELECT cuisine_name, restaurant_count, total_votes, avg_rating,
       CAST(rank() OVER (ORDER BY total_votes DESC NULLS FIRST) AS INTEGER) AS popularity_rank,
       CAST(rank() OVER (ORDER BY mean_t DESC) AS INTEGER) AS quality_rank
FROM g ORDER BY popularity_rank, cuisine_name
"""

# A cleaned row's columns that break a rule of the warehouse.
_FAULTS = {
    "name": "name IS NULL OR length(name) > 255",
    "location": "length(location) > 100",
    "primary_cuisine": "length(primary_cuisine) > 100",
    "rest_type": "length(rest_type) > 100",
    "zone": "length(zone) > 50",
    "rate": "abs(round(rate, 1)) > 99.9",
    "approx_cost_for_two": "round_even(approx_cost_for_two, 0) NOT BETWEEN -2147483648 AND 2147483647",
}
_ANY_FAULT = " OR ".join(f"coalesce({fault}, FALSE)" for fault in _FAULTS.values())

LOAD_WITH_QUARANTINE_SQL = f"""
WITH c AS (SELECT *, {_ANY_FAULT} AS bad FROM ({_CLEANED})), good AS (SELECT * FROM c WHERE NOT bad)
SELECT 'dim_location' AS table_name, 'all' AS column_name, count(DISTINCT location) AS row_count FROM good
UNION ALL SELECT 'dim_restaurant', 'all', count(DISTINCT name) FROM good
UNION ALL SELECT 'dim_cuisine', 'all', count(DISTINCT nullif(primary_cuisine, '')) FROM good
UNION ALL SELECT 'dim_restaurant_type', 'all', count(DISTINCT rest_type) FROM good
UNION ALL SELECT 'fact_restaurant_performance', 'all', count(location) FROM good
UNION ALL SELECT 'quarantine', 'all', count(*) FROM c WHERE bad
""" + "".join(f"UNION ALL SELECT 'quarantine', '{name}', count(*) FROM c WHERE {fault}\n" for name, fault in _FAULTS.items())

UNIFY_MEMBER_SPELLINGS_SQL = f"""
WITH c AS ({_CLEANED}),
m AS (
    SELECT 'dim_location' AS dimension, location AS member, 1 AS n, 0 AS known FROM c
    UNION ALL SELECT 'dim_restaurant', name, 1, 0 FROM c
    UNION ALL SELECT 'dim_cuisine', nullif(primary_cuisine, ''), 1, 0 FROM c
    UNION ALL SELECT 'dim_restaurant_type', rest_type, 1, 0 FROM c
    UNION ALL SELECT 'dim_location', location, 0, 1 FROM zone_lookup
),
s AS (
    SELECT dimension, member, sum(n)::BIGINT AS n_rows, max(known) AS known,
           lower(trim(regexp_replace(member, '{WHITESPACE_CLASS}+', ' ', 'g'))) AS plain
    FROM m WHERE member IS NOT NULL GROUP BY dimension, member
),
k AS (
    SELECT *, first_value(member) OVER (PARTITION BY dimension, plain ORDER BY known DESC, n_rows DESC, member) AS kept_member
    FROM s
)
SELECT dimension, member, kept_member, n_rows FROM k WHERE n_rows > 0 AND member != kept_member
"""
