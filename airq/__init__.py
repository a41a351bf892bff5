"""airq: an air-quality landing-zone pipeline and its analytics, built on Spark.

Raw sensor readings, a country list, a gas conversion table, operational
metrics and upload notifications go in; typed, cleaned and curated Parquet
tables, analytic views, alarms and streaming ingestion come out.  Every job is
declared with the DataFrame API so that Catalyst plans it and the work is
partitioned across the cluster.
"""

__all__ = ["settings", "schemas"]
