"""farelight: ride-hail trip analytics on Spark.

Cleans monthly trip files, scores their quality, computes yearly, monthly,
hourly and weekday metrics, publishes result documents and derives the
dashboard's rollups and report tables, all as lazy DataFrame operations.
"""

__version__ = "0.1.0"
