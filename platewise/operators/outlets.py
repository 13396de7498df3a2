"""Reports on outlets: a listing's url names its outlet, which may have several rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.parsing import empty_as_null
from platewise.operators.analytics import REVIEW_END, REVIEW_START, vote_threshold_and_mean
from platewise.operators.star import fact_rating, listing_facts


def shown_rating(rate: str) -> Column:
    """Aggregate: votes and rating of the rated row with most votes (then the higher rating)."""
    return F.max(F.when(F.col(rate).between(0, 5), F.struct("votes", F.col(rate).alias("rating"))))


def better_alternatives(cleaned: DataFrame, count: int = 3) -> DataFrame:
    """For popular but below-average outlets, the best-rated outlets of the same
    cuisine and neighbourhood that cost no more.

    An outlet takes the smallest name, location, cuisine and cost of its rows;
    outlets that lack a rating, location, cuisine or cost are left out.  Equal
    ratings are ordered by votes, then by url.

    What is best up to a price does not depend on who asks.  So the best are
    found once per price, then among the prices up to each one; outlets are
    never paired with each other, however many share a neighbourhood.
    """
    place = ["location", "cuisine"]
    outlets = (
        cleaned.filter("url IS NOT NULL").groupBy("url")
        .agg(shown_rating("rate").alias("shown"), F.min("name").alias("name"), F.min("location").alias("location"),
             F.min(empty_as_null("primary_cuisine")).alias("cuisine"), F.min("approx_cost_for_two").alias("cost"))
        .select("url", "name", *place, "cost", "shown.votes", "shown.rating").dropna(subset=["rating", *place, "cost"])
    )
    best_first = F.desc("rating"), F.desc_nulls_last("votes"), F.asc("url")

    def best(df: DataFrame, price: str) -> DataFrame:
        order = Window.partitionBy(*place, price).orderBy(*best_first)
        return df.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count)

    at_price = best(outlets, "cost").drop("place")
    busy = (
        outlets.crossJoin(F.broadcast(vote_threshold_and_mean(listing_facts(cleaned))))
        .filter((F.col("votes") > F.col("_threshold")) & (F.col("rating") < F.col("_mean_rating")))
    )
    limits = busy.select(*place, F.col("cost").alias("limit")).distinct()
    offers = best(at_price.join(limits, place).filter("cost <= limit"), "limit").select(
        *place, F.col("limit").alias("cost"), F.col("place").alias("position"), F.col("url").alias("alternative_url"),
        F.col("name").alias("alternative_name"), F.col("rating").alias("alternative_rating"))
    return busy.join(offers, [*place, "cost"]).filter(F.col("alternative_rating") > F.col("rating")).select(
        "url", "name", "rating", "position", "alternative_url", "alternative_name", "alternative_rating")


def disappointing_outlets(cleaned: DataFrame) -> DataFrame:
    """Urls with a located, named row of more votes than the 90th percentile and a rating below the mean."""
    return (
        cleaned.filter("url IS NOT NULL AND location IS NOT NULL AND name IS NOT NULL")
        .crossJoin(F.broadcast(vote_threshold_and_mean(listing_facts(cleaned))))
        .filter((F.col("votes") > F.col("_threshold")) & (fact_rating(F.col("rate")) < F.col("_mean_rating")))
        .select("url").distinct()
    )


def disappointment_words(raw: DataFrame, outlets: DataFrame) -> DataFrame:
    """Words in the reviews of ``outlets``, with how much more often they use them than other outlets'.

    ``raw`` has url and reviews_list, ``outlets`` distinct urls.  An outlet's
    equal reviews count once, and so does a word within a review, in lower case.
    Shares are of all reviews, those without words included.
    """
    pieces = F.split("reviews_list", rf"(?={REVIEW_START})")
    # Escapes such as \n are two characters here; the text proper opens with RATED.
    text = F.regexp_replace(F.regexp_replace("piece", f"^{REVIEW_START}", ""), r"(?s)\\.", " ")
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0)
    words = F.when(F.get(words, F.lit(0)) == "RATED", F.slice(words, 2, 1 << 30)).otherwise(words)
    reviews = (
        raw.filter("url IS NOT NULL").select("url", F.explode(pieces).alias("piece"))
        .filter(F.col("piece").rlike(f"^{REVIEW_START}"))
        .withColumn("piece", F.rtrim("piece", F.lit(REVIEW_END)))
        .groupBy("url", F.sha2("piece", 256).alias("review"))
        .agg(F.first(F.array_distinct(F.transform(words, F.lower))).alias("words"))
        .join(outlets.select("url", F.lit(1).alias("own")), "url", "left")
        .select("words", F.coalesce("own", F.lit(0)).alias("own"))
    )
    # A review's null word counts the review itself.
    counts = reviews.select("own", F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word")).groupBy(
        "word").agg(F.sum("own").alias("n_reviews"), F.sum(1 - F.col("own")).alias("others"))
    totals = counts.filter("word IS NULL").select(F.col("n_reviews").alias("all_own"), F.col("others").alias("all_others"))
    own_share = F.col("n_reviews") / F.col("all_own")
    other_share = F.try_divide("others", "all_others")
    return counts.filter("word IS NOT NULL AND n_reviews > 0").crossJoin(F.broadcast(totals)).select(
        "word", "n_reviews", own_share.alias("own_share"), other_share.alias("other_share"),
        F.try_divide(own_share, other_share).alias("lift"))
