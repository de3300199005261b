"""Stored tables that grow by export files, each file applied once.

``<store>/rows`` holds the rows, partitioned by the run that added them (and by
further columns where given). ``<store>/applied`` lists the files that each run
added; it is written last. Readers follow the list, so rows that a stopped run
left behind are never read, and the next run adds those files again.

Nothing stored is rewritten: a file that arrives late adds its rows to the
partitions they belong to.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from duescope.sources.tables import empty_table

RUN = "added_by"
APPLIED_SCHEMA = f"file_name string, {RUN} string"


def applied_files(spark: SparkSession, store: str) -> DataFrame:
    """The files that the store holds, with the run that added each."""
    try:
        return spark.read.schema(APPLIED_SCHEMA).parquet(f"{store.rstrip('/')}/applied")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, APPLIED_SCHEMA)


def applied_names(spark: SparkSession, store: str) -> set[str]:
    """Names of the applied files, for a caller that lists a folder anyway."""
    return {r[0] for r in applied_files(spark, store).select("file_name").collect()}


def not_applied(rows: DataFrame, store: str) -> DataFrame:
    """Rows of the files that the store does not hold yet."""
    known = applied_files(rows.sparkSession, store).select(F.col("file_name").alias("__known"))
    return rows.join(known, F.col("file_name").eqNullSafe(F.col("__known")), "left_anti")


def add_rows(rows: DataFrame, store: str, files: DataFrame | None = None, partition_by: tuple[str, ...] = ()) -> None:
    """Add ``rows``, then list the ``file_name`` of ``files`` as applied; without ``files``, that
    of the rows as they were stored, so that the exports are not read again for it."""
    run = f"run-{uuid.uuid4().hex}"
    root = store.rstrip("/")
    if partition_by:  # whole partitions to a task, large ones split
        rows = rows.hint("rebalance", *partition_by)
    rows.withColumn(RUN, F.lit(run)).write.mode("append").partitionBy(RUN, *partition_by).parquet(f"{root}/rows")
    if files is None:
        files = rows.sparkSession.read.schema(APPLIED_SCHEMA).parquet(f"{root}/rows").where(F.col(RUN) == run)
    # one output file, so that the list names all files of the run or none
    names = files.select("file_name").distinct().withColumn(RUN, F.lit(run))
    names.coalesce(1).write.mode("append").parquet(f"{root}/applied")


def stored_rows(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """All rows of applied files. The runs, one short name for each, become a
    partition filter."""
    runs = [r[0] for r in applied_files(spark, store).select(RUN).distinct().collect()]
    if not runs:
        return empty_table(spark, schema)
    whole = StructType([*schema.fields, StructField(RUN, StringType())])
    found = spark.read.schema(whole).parquet(f"{store.rstrip('/')}/rows")
    return found.where(F.col(RUN).isin(runs)).select(*schema.names)
