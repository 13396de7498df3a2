"""Listing analytics on Spark: clean raw restaurant listings, model them as a
star schema, answer ranking and market questions, feed a dashboard and group
neighbourhoods by dining pattern."""

__version__ = "0.1.0"
