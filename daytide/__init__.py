"""daytide: lifecycle of date-partitioned tables on Spark.

Register landed folders, slice wide call-record tables by day and column
manifest, load missing days incrementally into day-partitioned snapshots,
rebuild or backfill on request, materialize with a chosen layout, export by
day, apply two-tier retention and publish stable views, all with Spark's
DataFrame, SQL, catalog and Structured Streaming APIs.
"""

__version__ = "0.1.0"
