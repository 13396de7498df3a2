"""Reference SQL (DuckDB dialect) for the report jobs in ``reports``.

Each constant computes what the job of the same name returns, over views
named after the delivered tables (``listings_raw``, ``zone_lookup``, ...).
Tests run them in DuckDB and compare the results with Spark's.  Means are
rounded with exact integer arithmetic: ratings are held as integer tenths, and
a mean ``S / n`` rounded half away from zero to ``p`` places is
``(2 * S * 10^p + n) // (2 * n)`` for non-negative ``S``.
"""

from __future__ import annotations

from platewise.functions.parsing import NUMERAL_PATTERN, WHITESPACE_CLASS

_STRIP = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

_REVIEW = r"\(''Rated ([0-9]+(?:\.[0-9]+)?)'',"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '{_STRIP}', '', 'g')"


def _lenient(expr: str) -> str:
    s = _strip(expr)
    return (
        f"CASE WHEN regexp_matches({s}, '{NUMERAL_PATTERN}') "
        f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END"
    )


def _flag(expr: str) -> str:
    return f"CASE WHEN {expr} = 'Yes' THEN TRUE WHEN {expr} = 'No' THEN FALSE END"


def parsed_listings_sql(table: str = "listings_raw") -> str:
    """Parsed raw listings of one delivery, all 17 columns."""
    return f"""
SELECT url, address, name,
       {_flag('online_order')} AS online_order,
       {_flag('book_table')} AS book_table,
       {_lenient("replace(rate, '/5', '')")} AS rate,
       votes, phone, location, rest_type, dish_liked, cuisines,
       {_lenient("replace(approx_cost, ',', '')")} AS approx_cost_for_two,
       reviews_list, menu_item, listed_in_type, listed_in_city
FROM {table}
"""


def cleaned_listings_sql(table: str = "listings_raw") -> str:
    """One delivery cleaned on its own."""
    return f"""
SELECT d.url, d.address, d.name, d.online_order, d.book_table, d.rate, d.votes,
       d.location, d.rest_type, d.cuisines, d.approx_cost_for_two,
       d.listed_in_type, d.listed_in_city,
       coalesce(z.zone, 'Other') AS zone,
       {_strip("split_part(d.cuisines, ',', 1)")} AS primary_cuisine
FROM (SELECT DISTINCT * FROM ({parsed_listings_sql(table)}) p) d
LEFT JOIN zone_lookup z ON d.location = z.location
"""


def listing_facts_sql(table: str = "listings_raw") -> str:
    """Facts with natural keys; rating_t is the stored rating in integer tenths."""
    return f"""
SELECT name, location AS neighbourhood, zone,
       nullif(primary_cuisine, '') AS cuisine_name,
       rest_type AS type_name,
       CAST(round(rate, 1) AS DECIMAL(3,1)) AS rating,
       CAST(round(round(rate, 1) * 10) AS BIGINT) AS rating_t,
       votes,
       CAST(round_even(approx_cost_for_two, 0) AS INTEGER) AS avg_cost_for_two,
       online_order AS online_order_flag,
       book_table AS book_table_flag
FROM ({cleaned_listings_sql(table)}) c
WHERE location IS NOT NULL AND name IS NOT NULL
"""


PARSED_LISTINGS_SQL = parsed_listings_sql()
DEDUPE_LISTINGS_SQL = f"SELECT DISTINCT * FROM ({PARSED_LISTINGS_SQL}) p"
CLEANED_LISTINGS_SQL = cleaned_listings_sql()
LISTING_FACTS_SQL = listing_facts_sql()


def _mean_t(sum_t: str, n: str, places: int = 2) -> str:
    """Exact mean of integer tenths, rounded half away from zero, as double."""
    scale = 10 ** places
    return (
        f"CAST(sign({sum_t}) * ((2 * abs({sum_t}) * {scale} + 10 * ({n})) // (20 * ({n}))) "
        f"AS DOUBLE) / {scale}"
    )


def _mean_int(total: str, n: str) -> str:
    """Exact mean of non-negative integers rounded to a whole number, as double."""
    return f"CAST(((2 * ({total}) + ({n})) // (2 * ({n}))) AS DOUBLE)"


PARSE_RATING_SQL = f"""
SELECT rate, {_lenient("replace(rate, '/5', '')")} AS rating
FROM (SELECT DISTINCT rate FROM listings_raw) r
"""

PARSE_COST_SQL = f"""
SELECT approx_cost AS raw_cost, {_lenient("replace(approx_cost, ',', '')")} AS approx_cost_for_two
FROM (SELECT DISTINCT approx_cost FROM listings_raw) r
"""

PARSE_FLAGS_SQL = f"""
SELECT column_name, raw_value, {_flag('raw_value')} AS flag FROM (
  SELECT DISTINCT 'online_order' AS column_name, online_order AS raw_value FROM listings_raw
  UNION
  SELECT DISTINCT 'book_table', book_table FROM listings_raw) v
"""

ASSIGN_ZONE_SQL = """
SELECT r.location, coalesce(z.zone, 'Other') AS zone
FROM (SELECT DISTINCT location FROM listings_raw) r
LEFT JOIN zone_lookup z ON r.location = z.location
"""

PRIMARY_CUISINE_SQL = f"""
SELECT cuisines, {_strip("split_part(cuisines, ',', 1)")} AS primary_cuisine
FROM (SELECT DISTINCT cuisines FROM listings_raw) r
"""

UNMAPPED_LOCATIONS_SQL = f"""
SELECT location, count(*) AS count FROM ({CLEANED_LISTINGS_SQL}) c
WHERE location IS NOT NULL AND zone = 'Other'
GROUP BY location
"""

ZONE_DISTRIBUTION_SQL = f"""
SELECT zone, count(*) AS count FROM ({CLEANED_LISTINGS_SQL}) c GROUP BY zone
"""

_CLEANED_COLUMNS = [
    "url", "address", "name", "online_order", "book_table", "rate", "votes", "location",
    "rest_type", "cuisines", "approx_cost_for_two", "listed_in_type", "listed_in_city",
    "zone", "primary_cuisine",
]

CLEANED_NULL_COUNTS_SQL = (
    "SELECT column_name, null_count FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM cleaned"
        for c in _CLEANED_COLUMNS
    )
    + ") t WHERE null_count > 0"
)
CLEANED_NULL_COUNTS_SQL = f"WITH cleaned AS ({CLEANED_LISTINGS_SQL}) " + CLEANED_NULL_COUNTS_SQL

TOP_NEIGHBOURHOODS_SQL = f"""
WITH f AS ({LISTING_FACTS_SQL}),
g AS (
  SELECT neighbourhood, zone, {_mean_t('sum(rating_t)', 'count(*)')} AS avg_rating,
         count(*) AS total_restaurants, CAST(sum(votes) AS BIGINT) AS total_votes
  FROM f WHERE rating IS NOT NULL GROUP BY neighbourhood, zone)
SELECT * FROM g WHERE total_restaurants >= 10
ORDER BY avg_rating DESC, neighbourhood ASC LIMIT 10
"""

CUISINE_RANKINGS_SQL = f"""
WITH f AS ({LISTING_FACTS_SQL}),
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

ONLINE_ORDER_IMPACT_SQL = f"""
WITH f AS ({LISTING_FACTS_SQL})
SELECT CASE WHEN online_order_flag THEN 'Online Available' ELSE 'No Online Order' END AS order_type,
       count(*) AS total_restaurants,
       {_mean_t('sum(rating_t)', 'count(*)')} AS avg_rating,
       {_mean_int('sum(votes)', 'count(votes)')} AS avg_votes,
       {_mean_int('sum(avg_cost_for_two)', 'count(avg_cost_for_two)')} AS avg_cost_inr
FROM f WHERE rating IS NOT NULL GROUP BY online_order_flag
"""

COST_QUARTILES_SQL = f"""
WITH f AS ({LISTING_FACTS_SQL})
SELECT zone, name, avg_cost_for_two,
       CAST(ntile(4) OVER (PARTITION BY zone ORDER BY avg_cost_for_two, name) AS INTEGER) AS cost_quartile
FROM f WHERE avg_cost_for_two IS NOT NULL
ORDER BY zone, cost_quartile
"""

POPULAR_UNDERPERFORMERS_SQL = f"""
WITH f AS ({LISTING_FACTS_SQL}),
s AS (SELECT quantile_cont(CAST(votes AS DOUBLE), 0.9) AS t,
             sum(rating_t) AS st, count(rating_t) AS nt FROM f)
SELECT name, neighbourhood, zone, votes, rating, avg_cost_for_two
FROM f, s
WHERE rating IS NOT NULL AND votes > t AND rating_t * nt < st
ORDER BY votes DESC
"""

TYPE_PERFORMANCE_SQL = f"""
WITH f AS ({LISTING_FACTS_SQL}),
g AS (
  SELECT type_name, count(*) AS restaurant_count,
         {_mean_t('sum(rating_t)', 'count(*)')} AS avg_rating,
         {_mean_int('sum(votes)', 'count(votes)')} AS avg_votes,
         {_mean_int('sum(avg_cost_for_two)', 'count(avg_cost_for_two)')} AS avg_cost,
         count(*) FILTER (WHERE online_order_flag) AS online_order_count
  FROM f WHERE rating IS NOT NULL AND type_name IS NOT NULL GROUP BY type_name)
SELECT type_name, restaurant_count, avg_rating, avg_votes, avg_cost, online_order_count,
       CAST((2000 * online_order_count + restaurant_count) // (2 * restaurant_count) AS DOUBLE) / 10
         AS online_order_pct,
       CAST(rank() OVER (ORDER BY avg_rating DESC) AS INTEGER) AS rating_rank,
       CAST(rank() OVER (ORDER BY restaurant_count DESC) AS INTEGER) AS volume_rank
FROM g ORDER BY rating_rank, type_name
"""

ZONE_MARKET_GAP_SQL = f"""
WITH f AS ({LISTING_FACTS_SQL}),
b AS (SELECT * FROM f WHERE rating IS NOT NULL AND avg_cost_for_two IS NOT NULL),
c AS (SELECT CAST(sum(rating_t) AS HUGEINT) AS sc_t, CAST(sum(avg_cost_for_two) AS HUGEINT) AS sc_c,
             CAST(count(*) AS HUGEINT) AS nc FROM b),
z AS (SELECT zone, CAST(sum(rating_t) AS HUGEINT) AS sz_t, CAST(sum(avg_cost_for_two) AS HUGEINT) AS sz_c,
             CAST(count(*) AS HUGEINT) AS nz FROM b GROUP BY zone),
d AS (SELECT *, sz_t * nc - sc_t * nz AS dr, nz * nc AS m FROM z, c)
SELECT zone,
       {_mean_t('sz_t', 'nz')} AS zone_avg_rating,
       {_mean_int('sz_c', 'nz')} AS zone_avg_cost,
       {_mean_t('sc_t', 'nc')} AS city_avg_rating,
       {_mean_t('dr', 'm')} AS rating_gap,
       CAST(nz AS BIGINT) AS restaurant_count,
       CASE WHEN sz_c * nc > sc_c * nz AND dr < 0 THEN 'High Cost, Low Quality ⚠️'
            WHEN sz_c * nc < sc_c * nz AND dr > 0 THEN 'Low Cost, High Quality ✅'
            ELSE 'Balanced' END AS market_signal
FROM d ORDER BY zone_avg_cost DESC, zone
"""


# --- profiling ------------------------------------------------------------------------

_RAW_COLUMNS = [
    "url", "address", "name", "online_order", "book_table", "rate", "votes", "phone",
    "location", "rest_type", "dish_liked", "cuisines", "approx_cost", "reviews_list",
    "menu_item", "listed_in_type", "listed_in_city",
]

TABLE_SHAPE_SQL = """
SELECT column_name,
       CASE WHEN column_type = 'INTEGER' THEN 'int' ELSE 'string' END AS data_type,
       (SELECT count(*) FROM listings_raw) AS n_rows,
       CAST((SELECT count(*) FROM (DESCRIBE listings_raw)) AS INTEGER) AS n_columns
FROM (DESCRIBE listings_raw)
"""

NULL_REPORT_SQL = (
    "WITH n AS (SELECT count(*) AS rows FROM listings_raw), c AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM listings_raw"
        for c in _RAW_COLUMNS
    )
    + """)
SELECT column_name, null_count,
       CAST((1000 * null_count) // rows
            + CASE WHEN 2 * ((1000 * null_count) % rows) > rows
                     OR (2 * ((1000 * null_count) % rows) = rows AND ((1000 * null_count) // rows) % 2 = 1)
                   THEN 1 ELSE 0 END AS DOUBLE) / 10 AS null_pct
FROM c, n WHERE null_count > 0
ORDER BY null_count DESC, column_name
"""
)


def _value_counts_sql(column: str, limit: int | None) -> str:
    cut = f"WHERE position <= {limit}" if limit else ""
    return f"""
SELECT * FROM (
  SELECT '{column}' AS column_name,
         CAST(row_number() OVER (ORDER BY count(*) DESC, {column} ASC NULLS LAST) AS INTEGER) AS position,
         CAST({column} AS VARCHAR) AS value, count(*) AS count
  FROM listings_raw GROUP BY {column}) t {cut}
"""


RAW_VALUE_COUNTS_SQL = " UNION ALL ".join(
    _value_counts_sql(c, n) for c, n in [("rate", 20), ("approx_cost", 15), ("rest_type", None)]
)

DISTINCT_LOCATIONS_SQL = """
SELECT location, count(*) OVER () AS n_values
FROM (SELECT DISTINCT location FROM listings_raw WHERE location IS NOT NULL) l
ORDER BY location
"""

TOP_PRIMARY_CUISINES_SQL = f"""
SELECT {_strip("split_part(cuisines, ',', 1)")} AS primary_cuisine, count(*) AS count
FROM listings_raw WHERE cuisines IS NOT NULL
GROUP BY 1 ORDER BY count DESC, primary_cuisine ASC LIMIT 20
"""

DUPLICATE_COUNT_SQL = """
SELECT (SELECT count(*) FROM listings_raw)
     - (SELECT count(*) FROM (SELECT DISTINCT * FROM listings_raw) d) AS duplicates
"""

# --- dashboard datasets ---------------------------------------------------------------

FILTER_LISTINGS_SQL = f"""
SELECT name, neighbourhood, zone, cuisine_name, type_name, rating, votes, avg_cost_for_two,
       online_order_flag, book_table_flag
FROM ({LISTING_FACTS_SQL}) f
"""

RATING_BY_NEIGHBOURHOOD_SQL = f"""
SELECT neighbourhood, zone, {_mean_t('sum(rating_t)', 'count(*)')} AS avg_rating, count(*) AS n
FROM ({LISTING_FACTS_SQL}) f WHERE rating IS NOT NULL
GROUP BY neighbourhood, zone ORDER BY avg_rating DESC, neighbourhood
"""

CUISINE_SCATTER_SQL = f"""
SELECT cuisine_name, CAST(sum(votes) AS BIGINT) AS total_votes,
       {_mean_t('sum(rating_t)', 'count(*)')} AS avg_rating, count(*) AS n
FROM ({LISTING_FACTS_SQL}) f WHERE rating IS NOT NULL AND cuisine_name IS NOT NULL
GROUP BY cuisine_name
"""

ONLINE_ORDER_KPIS_SQL = f"""
SELECT online_order_flag AS flag, grouping(online_order_flag) = 1 AS is_total, count(*) AS n,
       {_mean_t('sum(rating_t)', 'nullif(count(rating_t), 0)')} AS avg_rating,
       {_mean_int('sum(votes)', 'nullif(count(votes), 0)')} AS avg_votes
FROM ({LISTING_FACTS_SQL}) f
GROUP BY ROLLUP (online_order_flag)
"""

COST_BOX_STATS_SQL = f"""
SELECT zone, CAST(min(avg_cost_for_two) AS DOUBLE) AS min_cost,
       quantile_cont(CAST(avg_cost_for_two AS DOUBLE), 0.25) AS q1_cost,
       quantile_cont(CAST(avg_cost_for_two AS DOUBLE), 0.5) AS median_cost,
       quantile_cont(CAST(avg_cost_for_two AS DOUBLE), 0.75) AS q3_cost,
       CAST(max(avg_cost_for_two) AS DOUBLE) AS max_cost
FROM ({LISTING_FACTS_SQL}) f WHERE avg_cost_for_two IS NOT NULL GROUP BY zone
"""

TYPE_VOLUME_SHARE_SQL = f"""
SELECT type_name, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({LISTING_FACTS_SQL}) f WHERE type_name IS NOT NULL
GROUP BY type_name ORDER BY n DESC, type_name
"""

TOP_DECILE_RATING_GAP_SQL = f"""
WITH f AS ({LISTING_FACTS_SQL}),
t AS (SELECT quantile_cont(CAST(votes AS DOUBLE), 0.9) AS threshold FROM f),
m AS (SELECT threshold,
             sum(rating_t) FILTER (WHERE votes > threshold) AS st, count(rating_t) FILTER (WHERE votes > threshold) AS nt,
             sum(rating_t) AS sa, count(rating_t) AS na
      FROM f, t GROUP BY threshold)
SELECT threshold, st / (10.0 * nullif(nt, 0)) AS top_avg, sa / (10.0 * nullif(na, 0)) AS overall_avg,
       (st * na - sa * nt) / (10.0 * nullif(nt, 0) * nullif(na, 0)) AS gap
FROM m
"""

ONLINE_ORDER_UPLIFT_SQL = f"""
WITH f AS ({LISTING_FACTS_SQL}),
m AS (SELECT avg(votes) FILTER (WHERE online_order_flag) AS on_v,
             avg(votes) FILTER (WHERE NOT online_order_flag) AS off_v,
             sum(rating_t) FILTER (WHERE online_order_flag) AS on_s, count(rating_t) FILTER (WHERE online_order_flag) AS on_n,
             sum(rating_t) FILTER (WHERE NOT online_order_flag) AS off_s, count(rating_t) FILTER (WHERE NOT online_order_flag) AS off_n
      FROM f)
SELECT on_v AS online_avg_votes, off_v AS offline_avg_votes,
       CASE WHEN off_v <> 0 THEN 100 * (on_v / off_v - 1) END AS votes_uplift_pct,
       on_s / (10.0 * nullif(on_n, 0)) AS online_avg_rating,
       off_s / (10.0 * nullif(off_n, 0)) AS offline_avg_rating,
       (on_s * off_n - off_s * on_n) / (10.0 * nullif(on_n, 0) * nullif(off_n, 0)) AS rating_diff
FROM m
"""

REVIEW_RATING_GAP_SQL = f"""
WITH listings AS (SELECT url, rate, votes, reviews_list FROM ({parsed_listings_sql()}) WHERE url IS NOT NULL),
shown AS (
    SELECT url, rate AS rating FROM listings WHERE rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY votes DESC NULLS LAST, rate DESC) = 1
),
reviews AS (
    SELECT DISTINCT url, stars, rtrim(body, ')], ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS body
    FROM (
        SELECT url, unnest(regexp_extract_all(reviews_list, '{_REVIEW}', 1)) AS stars,
               unnest(regexp_split_to_array(reviews_list, '{_REVIEW}')[2:]) AS body
        FROM listings
    )
)
SELECT url, rating, count(*) AS review_count, avg(stars::DOUBLE) AS review_rating,
       rating - avg(stars::DOUBLE) AS rating_gap
FROM shown JOIN reviews USING (url)
GROUP BY url, rating
"""

_STATS = f"""
stats AS (SELECT quantile_cont(CAST(votes AS DOUBLE), 0.9) AS t, sum(rating_t) / 10.0 / count(rating_t) AS m
          FROM ({LISTING_FACTS_SQL}))"""

BETTER_ALTERNATIVES_SQL = f"""
WITH c AS (SELECT * FROM ({CLEANED_LISTINGS_SQL}) WHERE url IS NOT NULL), {_STATS},
shown AS (
    SELECT url, votes, rate AS rating FROM c WHERE rate BETWEEN 0 AND 5
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY votes DESC NULLS LAST, rate DESC) = 1
),
o AS (
    SELECT url, any_value(s.votes) AS votes, any_value(s.rating) AS rating, min(name) AS name, min(location) AS location,
           min(nullif(primary_cuisine, '')) AS cuisine, min(approx_cost_for_two) AS cost
    FROM c JOIN shown s USING (url) GROUP BY url
)
SELECT a.url, a.name, a.rating,
       CAST(row_number() OVER (PARTITION BY a.url ORDER BY b.rating DESC, b.votes DESC NULLS LAST, b.url) AS INTEGER) AS position,
       b.url AS alternative_url, b.name AS alternative_name, b.rating AS alternative_rating
FROM o a JOIN o b ON a.location = b.location AND a.cuisine = b.cuisine AND b.cost <= a.cost AND b.rating > a.rating, stats
WHERE a.votes > t AND a.rating < m
QUALIFY position <= 3
"""

DISAPPOINTMENT_WORDS_SQL = f"""
WITH {_STATS},
busy AS (
    SELECT DISTINCT url FROM ({CLEANED_LISTINGS_SQL}), stats
    WHERE location IS NOT NULL AND name IS NOT NULL AND votes > t AND round(rate, 1) < m
),
reviews AS (
    SELECT DISTINCT url, url IN (SELECT url FROM busy WHERE url IS NOT NULL) AS own, stars,
           rtrim(body, ')], ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS body
    FROM (
        SELECT url, unnest(regexp_extract_all(reviews_list, '{_REVIEW}', 1)) AS stars,
               unnest(regexp_split_to_array(reviews_list, '{_REVIEW}')[2:]) AS body
        FROM listings_raw WHERE url IS NOT NULL
    )
),
found AS (
    SELECT own, regexp_extract_all(regexp_replace(body, '(?s)\\\\.', ' ', 'g'), '[\\p{{L}}\\p{{M}}]+') AS words FROM reviews
),
counts AS (
    SELECT word, count(*) FILTER (own) AS n_reviews, count(*) FILTER (NOT own) AS others
    FROM (SELECT own, unnest(list_distinct(list_transform(
              CASE WHEN words[1] = 'RATED' THEN words[2:] ELSE words END, lambda w: lower(w)))) AS word FROM found)
    GROUP BY word
),
shares AS (
    SELECT word, n_reviews, n_reviews / (SELECT count(*) FILTER (own) FROM reviews) AS own_share,
           others / nullif((SELECT count(*) FILTER (NOT own) FROM reviews), 0) AS other_share
    FROM counts WHERE n_reviews > 0
)
SELECT *, own_share / nullif(other_share, 0) AS lift FROM shares
"""
