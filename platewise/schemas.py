"""Column lists and Spark schemas of the raw, cleaned and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw listing columns in delivery order.  Every column is text as delivered,
# except votes.
RAW_COLUMNS = [
    "url",
    "address",
    "name",
    "online_order",
    "book_table",
    "rate",
    "votes",
    "phone",
    "location",
    "rest_type",
    "dish_liked",
    "cuisines",
    "approx_cost",
    "reviews_list",
    "menu_item",
    "listed_in_type",
    "listed_in_city",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c == "votes" else T.StringType(), True)
        for c in RAW_COLUMNS
    ]
)

# Free-text columns that take part in de-duplication and are then dropped.
DROPPED_TEXT_COLUMNS = ["phone", "reviews_list", "menu_item", "dish_liked"]

CLEANED_COLUMNS = [
    "url",
    "address",
    "name",
    "online_order",
    "book_table",
    "rate",
    "votes",
    "location",
    "rest_type",
    "cuisines",
    "approx_cost_for_two",
    "listed_in_type",
    "listed_in_city",
    "zone",
    "primary_cuisine",
]

CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("online_order", T.BooleanType()),
        T.StructField("book_table", T.BooleanType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("votes", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("rest_type", T.StringType()),
        T.StructField("cuisines", T.StringType()),
        T.StructField("approx_cost_for_two", T.DoubleType()),
        T.StructField("listed_in_type", T.StringType()),
        T.StructField("listed_in_city", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("primary_cuisine", T.StringType()),
    ]
)

# Denormalised warehouse listing: a fact with its members' natural keys.
LISTING_FACT_COLUMNS = [
    "name",
    "neighbourhood",
    "zone",
    "cuisine_name",
    "type_name",
    "rating",
    "votes",
    "avg_cost_for_two",
    "online_order_flag",
    "book_table_flag",
]

FEATURE_COLUMNS = [
    "avg_rating",
    "avg_votes",
    "avg_cost",
    "pct_online_order",
    "pct_book_table",
    "cuisine_diversity",
]

WAREHOUSE_SCHEMAS = {
    "dim_location": T.StructType(
        [
            T.StructField("location_id", T.LongType(), False),
            T.StructField("neighbourhood", T.StringType(), False),
            T.StructField("zone", T.StringType(), False),
        ]
    ),
    "dim_restaurant": T.StructType(
        [
            T.StructField("restaurant_id", T.LongType(), False),
            T.StructField("name", T.StringType(), False),
        ]
    ),
    "dim_cuisine": T.StructType(
        [
            T.StructField("cuisine_id", T.LongType(), False),
            T.StructField("cuisine_name", T.StringType(), False),
            T.StructField("cuisine_category", T.StringType(), True),
        ]
    ),
    "dim_restaurant_type": T.StructType(
        [
            T.StructField("rest_type_id", T.LongType(), False),
            T.StructField("type_name", T.StringType(), False),
        ]
    ),
    "fact_restaurant_performance": T.StructType(
        [
            T.StructField("id", T.LongType(), False),
            T.StructField("restaurant_id", T.LongType(), True),
            T.StructField("location_id", T.LongType(), True),
            T.StructField("cuisine_id", T.LongType(), True),
            T.StructField("rest_type_id", T.LongType(), True),
            T.StructField("rating", T.DecimalType(3, 1), True),
            T.StructField("votes", T.IntegerType(), True),
            T.StructField("avg_cost_for_two", T.IntegerType(), True),
            T.StructField("online_order_flag", T.BooleanType(), True),
            T.StructField("book_table_flag", T.BooleanType(), True),
        ]
    ),
}

DIMENSION_TABLES = ["dim_location", "dim_restaurant", "dim_cuisine", "dim_restaurant_type"]
FACT_TABLE = "fact_restaurant_performance"
WAREHOUSE_TABLES = DIMENSION_TABLES + [FACT_TABLE]
