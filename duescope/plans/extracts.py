"""Source extracts: the rows each report fetches from its database.

Each extract is a filter (and for notes, the label decoding) over a source
DataFrame. Given a JDBC DataFrame from ``duescope.sources.jdbc.read_table``,
the date bounds are literals that Spark pushes into the database query, and
the read is split by the table's numeric id; given Parquet, the same bounds
become pushed Parquet filters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duescope.functions.dates import as_date, month_start
from duescope.operators.filters import after_date, in_calendar_month
from duescope.plans.normalize import label_comments
from duescope.plans.reports import DEFAULT_AS_OF, DEFAULT_TICKETS_SINCE
from duescope.sources import jdbc
from duescope.sources.tables import TableFolder


def logins_extract(logins: DataFrame, view: DataFrame, cutoff: _dt.date) -> DataFrame:
    """Logins dated strictly after ``cutoff`` of customers in the collection
    view. Repeated login rows stay; repeated view ids do not multiply rows."""
    return (logins.where(after_date("create_date", cutoff))
            .join(view.select("customer_id").where(F.col("customer_id").isNotNull()), "customer_id", "left_semi")
            .select("customer_id", "create_date", "source", "app_type"))


def tickets_extract(tickets: DataFrame, since=DEFAULT_TICKETS_SINCE) -> DataFrame:
    """Tickets dated strictly after ``since``, time cut to the day."""
    return tickets.where(after_date("create_date", since)).select(
        "id", "user_id", "source", F.to_date("create_date").alias("create_date"))


def comments_extract(comments: DataFrame, labels: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """The month's notes decoded through the label tables, newest first."""
    c = comments.where(in_calendar_month("create_date", as_of))
    out = label_comments(c, **labels).select(
        "id", F.col("customer_id").cast("bigint"), F.col("disposition").alias("collection_disposition"),
        F.col("sub_disposition").alias("collection_sub_disposition"),
        F.col("sub_disposition2").alias("collection_sub_disposition2"), "callback_date", "ptp_date", "comment_date")
    return out.orderBy(F.desc("comment_date"))


# --------------------------------------------------------------------------- database readers
def logins_from_database(spark: SparkSession, url: str, properties: dict, cutoff: _dt.date,
                         logins_table: str = "device_login_logs", view_table: str = "collection_view",
                         num_partitions: int = 8) -> DataFrame:
    logins = jdbc.read_table(spark, url, logins_table, properties, "customer_id", num_partitions=num_partitions)
    view = jdbc.read_table(spark, url, view_table, properties)
    return logins_extract(logins, view, cutoff)


def tickets_from_database(spark: SparkSession, url: str, properties: dict, since=DEFAULT_TICKETS_SINCE,
                          table: str = "tickets", num_partitions: int = 8) -> DataFrame:
    return tickets_extract(jdbc.read_table(spark, url, table, properties, "id", num_partitions=num_partitions), since)


def comments_from_database(spark: SparkSession, url: str, properties: dict, as_of=DEFAULT_AS_OF,
                           table: str = "collection_comments", label_tables: dict[str, str] | None = None,
                           num_partitions: int = 8) -> DataFrame:
    names = label_tables or {n: n for n in ("comment_types", "collection_status", "disposition_header",
                                            "disposition", "sub_disposition")}
    labels = {k: jdbc.read_table(spark, url, v, properties) for k, v in names.items()}
    comments = jdbc.read_table(spark, url, table, properties, "id", num_partitions=num_partitions)
    return comments_extract(comments, labels, as_of)


# --------------------------------------------------------------------------- runners over Parquet tables
def run_logins_extract(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, cutoff=None) -> DataFrame:
    t = TableFolder(spark, folder)
    return logins_extract(t.device_logins, t.collection_view, as_date(cutoff) if cutoff else month_start(as_of))


def run_tickets_extract(spark: SparkSession, folder: str, since=DEFAULT_TICKETS_SINCE) -> DataFrame:
    return tickets_extract(TableFolder(spark, folder).tickets, since)


def run_comments_extract(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = TableFolder(spark, folder)
    return comments_extract(t.collection_comments, t.labels(), as_of)


LOGINS_EXTRACT_SQL = """
SELECT customer_id, create_date, source, app_type FROM device_logins
WHERE CAST(create_date AS DATE) > DATE '2025-03-01'
  AND customer_id IN (SELECT customer_id FROM collection_view WHERE customer_id IS NOT NULL)"""

TICKETS_EXTRACT_SQL = """
SELECT id, user_id, source, CAST(create_date AS DATE) AS create_date FROM tickets
WHERE CAST(create_date AS DATE) > DATE '2024-01-01'"""
