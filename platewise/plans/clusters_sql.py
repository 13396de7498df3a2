"""Reference SQL (DuckDB dialect) for the deterministic clustering inputs in
``clusters``: the feature table, its complete rows, their z-scores and the
high-vote outliers.  k-means and PCA results are checked by properties in
tests instead, since several assignments can be equally valid."""

from __future__ import annotations

from platewise.plans.reports_sql import LISTING_FACTS_SQL, _mean_int, _mean_t

_SHARE = "CAST((200 * count(*) FILTER (WHERE {c}) + count(*)) // (2 * count(*)) AS DOUBLE) / 100"

NEIGHBOURHOOD_FEATURES_SQL = f"""
SELECT neighbourhood, zone, count(*) AS total_restaurants,
       {_mean_t('sum(rating_t)', 'count(*)')} AS avg_rating,
       {_mean_int('sum(votes)', 'nullif(count(votes), 0)')} AS avg_votes,
       {_mean_int('sum(avg_cost_for_two)', 'nullif(count(avg_cost_for_two), 0)')} AS avg_cost,
       {_SHARE.format(c='online_order_flag')} AS pct_online_order,
       {_SHARE.format(c='book_table_flag')} AS pct_book_table,
       count(DISTINCT cuisine_name) AS cuisine_diversity
FROM ({LISTING_FACTS_SQL}) f WHERE rating IS NOT NULL
GROUP BY neighbourhood, zone HAVING count(*) >= 5
ORDER BY total_restaurants DESC, neighbourhood
"""

_FEATURES = ["avg_rating", "avg_votes", "avg_cost", "pct_online_order", "pct_book_table", "cuisine_diversity"]

COMPLETE_FEATURES_SQL = f"""
SELECT neighbourhood, zone, {", ".join(_FEATURES)}
FROM ({NEIGHBOURHOOD_FEATURES_SQL}) f
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _FEATURES)}
"""

STANDARDIZE_FEATURES_SQL = f"""
SELECT neighbourhood, zone, {", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () "
    f"ELSE 0.0 END AS {c}" for c in _FEATURES)}
FROM ({COMPLETE_FEATURES_SQL}) p
"""

HIGH_VOTE_OUTLIERS_SQL = f"""
WITH p AS ({COMPLETE_FEATURES_SQL})
SELECT neighbourhood, avg_votes FROM p
WHERE avg_votes > (SELECT quantile_cont(avg_votes, 0.85) FROM p)
"""
