"""Shared inputs of the jobs: a delivery folder read, cleaned and turned into facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators.clean import clean_listings, finish_cleaning, parse_listing_values
from platewise.operators.star import listing_facts
from platewise.sources.tables import read_listings, read_zone_lookup


def raw_listings(spark: SparkSession, data_dir: str, delivery: str = "listings_raw") -> DataFrame:
    return read_listings(spark, data_dir, delivery)


def cleaned_listings(spark: SparkSession, data_dir: str, delivery: str = "listings_raw") -> DataFrame:
    """A delivery cleaned on its own against the folder's zone lookup."""
    return clean_listings(read_listings(spark, data_dir, delivery), read_zone_lookup(spark, data_dir))


def repeated_listings(spark: SparkSession, data_dir: str, delivery: str = "listings_raw") -> DataFrame:
    """Cleaned listings with repeated rows still in: enough to find distinct
    members, and without the text that de-duplication compares."""
    return finish_cleaning(
        parse_listing_values(read_listings(spark, data_dir, delivery)), read_zone_lookup(spark, data_dir))


def facts(spark: SparkSession, data_dir: str, delivery: str = "listings_raw") -> DataFrame:
    """The delivery's warehouse facts with their members' natural keys."""
    return listing_facts(cleaned_listings(spark, data_dir, delivery))
