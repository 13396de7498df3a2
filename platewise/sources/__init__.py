"""Reading and writing listing tables: Parquet deliveries, CSV, the warehouse."""
