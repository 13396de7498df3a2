"""The seven warehouse reports over listing facts.

Every function takes the denormalised facts (``listing_facts`` or
``Star.listing_view``: name, neighbourhood, zone, cuisine_name, type_name,
rating, votes, avg_cost_for_two, online_order_flag, book_table_flag) and
returns a DataFrame.  "Rated" means the rating is not null.  Means are exact
and rounded once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.numeric import exact_avg, rounded_avg
from platewise.operators.common import EARLIER, expand_counts, range_starts, stage

# The head of a review in a listing's review text, and what may trail a review.
REVIEW_START = r"\('Rated ([0-9]+(?:\.[0-9]+)?)',"
REVIEW_END = ")], \t\n\v\f\r"

HIGH_COST_LOW_QUALITY = "High Cost, Low Quality ⚠️"
LOW_COST_HIGH_QUALITY = "Low Cost, High Quality ✅"
BALANCED = "Balanced"


def rated(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("rating").isNotNull())


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` for integers ``numerator >= 0`` and
    ``denominator > 0``, rounded half away from zero to ``places`` with exact
    integer arithmetic, as a double."""
    scale = 10**places
    num = numerator.cast("long") * (2 * scale) + denominator.cast("long")
    den = denominator.cast("long") * 2
    quotient = (num - F.pmod(num, den)) / den
    return (quotient / scale).cast("double")


def top_neighbourhoods(facts: DataFrame, min_rated: int = 10, limit: int = 10) -> DataFrame:
    """The best-rated neighbourhoods among those with enough rated listings.

    Groups rated facts by neighbourhood (and its zone), keeps groups of at
    least ``min_rated`` rows and returns the ``limit`` with the highest
    rounded mean rating, ties by neighbourhood.  ``total_restaurants`` counts
    listings, not distinct restaurants.
    """
    grouped = rated(facts).groupBy("neighbourhood", "zone").agg(
        rounded_avg("rating", 2).alias("avg_rating"),
        F.count(F.lit(1)).alias("total_restaurants"),
        F.sum("votes").cast("long").alias("total_votes"),
    )
    return best_neighbourhoods(grouped, min_rated, limit)


def best_neighbourhoods(grouped: DataFrame, min_rated: int = 10, limit: int = 10) -> DataFrame:
    """The ``limit`` best of neighbourhoods with their mean rating and counts."""
    return (
        grouped.filter(F.col("total_restaurants") >= min_rated)
        .orderBy(F.col("avg_rating").desc(), F.col("neighbourhood").asc())
        .limit(limit)
    )


def cuisine_rankings(facts: DataFrame) -> DataFrame:
    """Cuisines ranked by popularity (total votes) and by quality (mean rating).

    A cuisine whose votes are all null ranks as the most popular.  Quality is
    ranked on the unrounded mean, so close means still rank apart.  The rank
    windows see one row per cuisine, never listing-sized data.
    """
    grouped = (
        rated(facts)
        .filter(F.col("cuisine_name").isNotNull())
        .groupBy("cuisine_name")
        .agg(
            F.count(F.lit(1)).alias("restaurant_count"),
            F.sum("votes").cast("long").alias("total_votes"),
            exact_avg("rating").alias("_mean"),
        )
    )
    return ranked_cuisines(grouped)


def ranked_cuisines(grouped: DataFrame) -> DataFrame:
    """Cuisines with counts and unrounded mean (``_mean``), ranked in both ways."""
    return (
        grouped.withColumn("avg_rating", F.round("_mean", 2).cast("double"))
        .withColumn(
            "popularity_rank", F.rank().over(Window.orderBy(F.col("total_votes").desc_nulls_first()))
        )
        .withColumn("quality_rank", F.rank().over(Window.orderBy(F.col("_mean").desc())))
        .select(
            "cuisine_name", "restaurant_count", "total_votes", "avg_rating",
            "popularity_rank", "quality_rank",
        )
        .orderBy("popularity_rank", "cuisine_name")
    )


def online_order_impact(facts: DataFrame) -> DataFrame:
    """Rated listings with and without online ordering.

    Grouped by the flag itself: true, false and null are three groups, and
    false and null share the label ``No Online Order``.
    """
    grouped = rated(facts).groupBy("online_order_flag").agg(
        F.count(F.lit(1)).alias("total_restaurants"),
        rounded_avg("rating", 2).alias("avg_rating"),
        rounded_avg("votes", 0, wide=True).alias("avg_votes"),
        rounded_avg("avg_cost_for_two", 0, wide=True).alias("avg_cost_inr"),
    )
    return labelled_order_types(grouped)


def labelled_order_types(grouped: DataFrame) -> DataFrame:
    """Means per order flag, with the flag's label."""
    label = F.when(F.col("online_order_flag"), F.lit("Online Available")).otherwise(
        F.lit("No Online Order")
    )
    return grouped.select(
        label.alias("order_type"), "total_restaurants", "avg_rating", "avg_votes", "avg_cost_inr"
    )


def _tile(position: Column, n: Column, tiles: int) -> Column:
    """1-based tile of a 0-based ``position`` among ``n`` rows split into
    ``tiles`` consecutive buckets, earlier buckets taking the remainder."""
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1)) + 1).otherwise(
        r + F.floor((position - big) / q) + 1
    ).cast("int")


def _tile_start(tile: Column, n: Column, tiles: int) -> Column:
    """0-based first position of a 1-based tile."""
    q = F.floor(n / tiles)
    r = n - q * tiles
    return (tile - 1) * q + F.least(tile - 1, r)


def cost_quartiles(facts: DataFrame, tiles: int = 4) -> DataFrame:
    """Every priced listing with its cost quartile within its zone.

    Rows are ordered by cost, then name, and cut into ``tiles`` consecutive
    buckets whose sizes differ by at most one.  Counts per price tell which
    prices lie in one bucket whole; that settles their listings.  Only a price
    on an edge between buckets (at most ``tiles - 1`` in a zone) needs its
    names in order, and these are split into ranges.  So neither a zone nor a
    price is ever one task.  Rows still tied on (zone, cost, name) are equal in
    the output, so the result is the same as a per-zone ``ntile``.
    """
    spark = facts.sparkSession
    price = ["zone", "avg_cost_for_two"]
    priced = facts.filter(F.col("avg_cost_for_two").isNotNull())
    names = stage(spark, priced.groupBy(*price, "name").agg(F.count(F.lit(1)).alias("c")), "priced-names")
    by_cost = Window.partitionBy("zone").orderBy("avg_cost_for_two").rowsBetween(*EARLIER)
    n, begin = F.col("n"), F.col("cost_start")
    prices = stage(spark, names.groupBy(*price).agg(F.sum("c").alias("cc")).select(
        *price, "cc",
        F.coalesce(F.sum("cc").over(by_cost), F.lit(0)).alias("cost_start"),
        F.sum("cc").over(Window.partitionBy("zone")).alias("n"),
    ).select(
        *price, "cost_start", "n", _tile(begin, n, tiles).alias("first"),
        _tile(begin + F.col("cc") - 1, n, tiles).alias("last"),
    ), "prices")
    placed = names.join(prices, price)
    whole = placed.filter("first = last").select(*price, "name", F.col("first").alias("cost_quartile"), F.col("c").alias("k"))
    edges = range_starts(placed.filter("first < last"), price, "name", "c", "name_start").withColumn(
        "start", begin + F.col("name_start"))
    end = F.col("start") + F.col("c")
    spans = edges.withColumn(
        "cost_quartile", F.explode(F.sequence(_tile(F.col("start"), n, tiles), _tile(end - 1, n, tiles))))
    tile = F.col("cost_quartile")
    size = F.least(end, _tile_start(tile + 1, n, tiles)) - F.greatest("start", _tile_start(tile, n, tiles))
    counted = whole.unionByName(spans.select(*price, "name", "cost_quartile", size.alias("k")))
    return expand_counts(counted, "k", ["zone", "cost_quartile", "avg_cost_for_two", "name"]).select(
        "zone", "name", F.col("avg_cost_for_two").cast("int"), "cost_quartile")


def vote_threshold_and_mean(facts: DataFrame, percentile: float = 0.9) -> DataFrame:
    """One row: the exact continuous vote percentile of all facts and the
    exact mean rating of rated facts."""
    return facts.agg(
        F.percentile(F.col("votes"), F.lit(percentile)).alias("_threshold"),
        exact_avg("rating").alias("_mean_rating"),
    )


def popular_underperformers(facts: DataFrame, percentile: float = 0.9) -> DataFrame:
    """Rated listings with more votes than the percentile of all facts' votes
    (rated or not) and a rating below the overall mean, most votes first.

    Both thresholds come from one aggregate; the one-row result is broadcast.
    """
    stats = vote_threshold_and_mean(facts, percentile)
    return _underperformers(facts, stats)


def approx_popular_underperformers(facts: DataFrame, percentile: float = 0.9) -> DataFrame:
    """As ``popular_underperformers`` with the threshold from counts per vote value.

    Counting first leaves one row per distinct vote value for the percentile.
    """
    counts = facts.groupBy("votes").agg(F.count(F.lit(1)).alias("n"))
    threshold = counts.agg(F.percentile("votes", F.lit(percentile), F.col("n")).alias("_threshold"))
    mean = facts.agg(exact_avg("rating").alias("_mean_rating"))
    return _underperformers(facts, threshold.crossJoin(F.broadcast(mean)))


def _underperformers(facts: DataFrame, stats: DataFrame) -> DataFrame:
    return (
        rated(facts)
        .crossJoin(F.broadcast(stats))
        .filter((F.col("votes") > F.col("_threshold")) & (F.col("rating") < F.col("_mean_rating")))
        .select("name", "neighbourhood", "zone", "votes", "rating", "avg_cost_for_two")
        .orderBy(F.col("votes").desc(), "rating", "name", "neighbourhood", "zone", "avg_cost_for_two")
    )


def type_performance(facts: DataFrame) -> DataFrame:
    """Establishment types compared on rating, votes, cost and online ordering.

    A null flag counts as offline.  Types are ranked on the rounded mean
    rating (equal rounded means share a rank) and on their listing count.
    """
    grouped = (
        rated(facts)
        .filter(F.col("type_name").isNotNull())
        .groupBy("type_name")
        .agg(
            F.count(F.lit(1)).alias("restaurant_count"),
            rounded_avg("rating", 2).alias("avg_rating"),
            rounded_avg("votes", 0, wide=True).alias("avg_votes"),
            rounded_avg("avg_cost_for_two", 0, wide=True).alias("avg_cost"),
            F.count_if(F.col("online_order_flag")).alias("online_order_count"),
        )
    )
    return ranked_types(grouped)


def ranked_types(grouped: DataFrame) -> DataFrame:
    """Types with their means and counts, ranked by both."""
    return (
        grouped.withColumn(
            "online_order_pct",
            rounded_ratio(F.col("online_order_count") * 100, F.col("restaurant_count"), 1),
        )
        .withColumn("rating_rank", F.rank().over(Window.orderBy(F.col("avg_rating").desc())))
        .withColumn("volume_rank", F.rank().over(Window.orderBy(F.col("restaurant_count").desc())))
        .select(
            "type_name", "restaurant_count", "avg_rating", "avg_votes", "avg_cost",
            "online_order_count", "online_order_pct", "rating_rank", "volume_rank",
        )
        .orderBy("rating_rank", "type_name")
    )


def zone_market_gap(facts: DataFrame) -> DataFrame:
    """Each zone's mean cost and rating against the city's, with a signal.

    Only facts with both a rating and a cost count; the city means weight
    every such listing equally.  The gap and the signal use unrounded means.
    """
    base = facts.filter(F.col("rating").isNotNull() & F.col("avg_cost_for_two").isNotNull())
    city = base.agg(
        exact_avg("rating").alias("_city_rating"),
        exact_avg("avg_cost_for_two", wide=True).alias("_city_cost"),
    )
    zones = base.groupBy("zone").agg(
        exact_avg("rating").alias("_zone_rating"),
        exact_avg("avg_cost_for_two", wide=True).alias("_zone_cost"),
        F.count(F.lit(1)).alias("restaurant_count"),
    )
    return compared_zones(zones, city)


def compared_zones(zones: DataFrame, city: DataFrame) -> DataFrame:
    """Zones' unrounded means against the city's (one row), with a signal."""
    zr, zc, cr, cc = (F.col(c) for c in ("_zone_rating", "_zone_cost", "_city_rating", "_city_cost"))
    signal = (
        F.when((zc > cc) & (zr < cr), F.lit(HIGH_COST_LOW_QUALITY))
        .when((zc < cc) & (zr > cr), F.lit(LOW_COST_HIGH_QUALITY))
        .otherwise(F.lit(BALANCED))
    )
    return (
        zones.crossJoin(F.broadcast(city))
        .select(
            "zone",
            F.round(zr, 2).cast("double").alias("zone_avg_rating"),
            F.round(zc, 0).cast("double").alias("zone_avg_cost"),
            F.round(cr, 2).cast("double").alias("city_avg_rating"),
            F.round(zr - cr, 2).cast("double").alias("rating_gap"),
            "restaurant_count",
            signal.alias("market_signal"),
        )
        .orderBy(F.col("zone_avg_cost").desc(), F.col("zone").asc())
    )



def zone_market_gap_by_type(facts: DataFrame) -> DataFrame:
    """``zone_market_gap`` within every establishment type.

    A zone's listings of a type are compared with the city's listings of that
    type; a type found in one zone only is balanced with gap 0.
    """
    base = facts.filter("type_name IS NOT NULL AND rating IS NOT NULL AND avg_cost_for_two IS NOT NULL")
    means = exact_avg("rating"), exact_avg("avg_cost_for_two", wide=True)
    city = base.groupBy("type_name").agg(means[0].alias("_city_rating"), means[1].alias("_city_cost"))
    zones = base.groupBy("type_name", "zone").agg(
        means[0].alias("_zone_rating"), means[1].alias("_zone_cost"), F.count(F.lit(1)).alias("restaurant_count"))
    zr, zc, cr, cc = (F.col(c) for c in ("_zone_rating", "_zone_cost", "_city_rating", "_city_cost"))
    signal = (
        F.when((zc > cc) & (zr < cr), F.lit(HIGH_COST_LOW_QUALITY))
        .when((zc < cc) & (zr > cr), F.lit(LOW_COST_HIGH_QUALITY))
        .otherwise(F.lit(BALANCED))
    )
    return zones.join(city, "type_name").select(
        "type_name", "zone",
        F.round(zr, 2).cast("double").alias("zone_avg_rating"),
        F.round(zc, 0).cast("double").alias("zone_avg_cost"),
        F.round(cr, 2).cast("double").alias("city_avg_rating"),
        F.round(zr - cr, 2).cast("double").alias("rating_gap"),
        "restaurant_count", signal.alias("market_signal"),
    ).orderBy("type_name", F.desc("zone_avg_cost"), "zone")


def rating_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Outlets whose rating or votes a later delivery changed, with both states.

    ``before`` and ``after`` have url, rating and votes.  A state is a rating
    with its votes.  An outlet counts when ``after`` holds a state that none of
    its earlier rows has; of several, the one with most votes (then the higher
    rating) is shown.
    """
    old, new = (d.filter("url IS NOT NULL").select("url", "rating", "votes").distinct() for d in (before, after))
    state = F.max(F.struct("votes", "rating"))
    changed = new.join(
        old, (new.url == old.url) & new.rating.eqNullSafe(old.rating) & new.votes.eqNullSafe(old.votes), "left_anti")
    return (
        old.groupBy("url").agg(state.alias("o")).join(changed.groupBy("url").agg(state.alias("n")), "url")
        .select("url", F.col("o.rating").alias("old_rating"), F.col("n.rating").alias("new_rating"),
                F.col("o.votes").alias("old_votes"), F.col("n.votes").alias("new_votes"))
    )


def review_rating_gap(listings: DataFrame) -> DataFrame:
    """Every outlet's shown rating beside the mean rating in its reviews.

    ``listings`` has url, rating, votes and reviews_list.  A review starts at
    ``('Rated 4.0',`` and runs to the next one; an outlet's equal reviews count
    once, in whatever row they stand.  The rating comes from the rated row with
    most votes (then the higher rating).  Outlets without a rating or without
    reviews have no row.
    """
    known = listings.filter("url IS NOT NULL")
    shown = known.filter("rating IS NOT NULL").groupBy("url").agg(F.max(F.struct("votes", "rating")).alias("s"))
    pieces = F.split("reviews_list", rf"(?={REVIEW_START})")
    reviews = (
        known.select("url", F.explode(pieces).alias("piece"))
        .withColumn("stars", F.regexp_extract("piece", f"^{REVIEW_START}", 1))
        .filter("stars != ''")
        .select("url", F.col("stars").cast("double").alias("stars"),
                F.sha2(F.rtrim("piece", F.lit(REVIEW_END)), 256).alias("review"))
        .distinct()
        .groupBy("url").agg(F.count(F.lit(1)).alias("review_count"), F.avg("stars").alias("review_rating"))
    )
    return shown.join(reviews, "url").select(
        "url", F.col("s.rating").alias("rating"), "review_count", "review_rating",
        (F.col("s.rating") - F.col("review_rating")).alias("rating_gap"))


def cuisine_gaps(facts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each cuisine's share of a neighbourhood's listings and of its cluster peers'.

    One row for every neighbourhood of ``assignments`` (neighbourhood, cluster)
    and cuisine found in its cluster.  A share of no listings is null.
    """
    places = assignments.select("neighbourhood", "cluster")
    own = (
        facts.filter("cuisine_name IS NOT NULL").groupBy("neighbourhood", "cuisine_name")
        .agg(F.count(F.lit(1)).alias("own")).join(places, "neighbourhood")
    )
    cuisines = own.groupBy("cluster", "cuisine_name").agg(F.sum("own").alias("everywhere"))
    totals = own.groupBy("neighbourhood").agg(F.sum("own").alias("own_total"))
    clusters = own.groupBy("cluster").agg(F.sum("own").alias("total"))
    n, all_own = (F.coalesce(c, F.lit(0)) for c in ("own", "own_total"))
    own_share = F.try_divide(n, all_own)
    peer_share = F.try_divide(F.col("everywhere") - n, F.col("total") - all_own)
    return (
        places.join(cuisines, "cluster").join(clusters, "cluster").join(totals, "neighbourhood", "left")
        .join(own.drop("cluster"), ["neighbourhood", "cuisine_name"], "left")
        .select("neighbourhood", "cluster", "cuisine_name", own_share.alias("own_share"),
                peer_share.alias("peer_share"), (peer_share - own_share).alias("share_gap"))
    )
