"""lakeshore: catalog tables, SQL, files, object-store jobs and folder ingestion on Spark.

Every operation is a plain function that takes and returns DataFrames. The caller owns the
SparkSession. Work that touches storage (object reads, writes, copies, listings) runs on
executors over a manifest DataFrame of keys, never as a loop on the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
