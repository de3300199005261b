"""Database sources read over JDBC in parallel partitions.

Filters written on the returned DataFrame (date cutoffs, id ranges) are
pushed into the statement the database runs, and a numeric partition column
splits the read into ``num_partitions`` range queries. Credentials come from
the caller's ``properties``; nothing is read from the environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """A table or ``(subquery) alias`` as a DataFrame. With a partition column
    and bounds, rows are read by ``num_partitions`` parallel range queries;
    rows outside the bounds still land in the first or last range."""
    r = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
         .option("fetchsize", fetch_size).option("pushDownPredicate", True)
         .option("preferTimestampNTZ", True))  # times without a zone, as in the stored tables
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            b = bounds(spark, url, table, partition_column, properties)
            lower_bound, upper_bound = b
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
             .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return r.load()


def bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple[int, int]:
    """Least and greatest value of a numeric column, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    r = spark.read.format("jdbc").option("url", url).option("dbtable", q)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    row = r.load().first()
    lo, hi = row["lo"], row["hi"]
    return (int(lo) if lo is not None else 0, int(hi) if hi is not None else 0)
