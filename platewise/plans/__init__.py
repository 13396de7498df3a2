"""Jobs over a delivery folder, each taking ``(spark, data_dir)``."""
