"""Parquet tables of a reporting run: loading by name, with typed empties.

A folder holds one ``<name>.parquet`` per source table. Reports only select
the columns they use, so Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas of the raw source tables (all columns nullable).
SCHEMAS = {
    "allocation_rows": "customer_id string, file_name string, agency string, dpd_bucket string, "
                       "pos_amount double, product string",
    "collection_view": "customer_id bigint",
    "device_logins": "customer_id bigint, create_date timestamp_ntz, source string, app_type string",
    "tickets": "id bigint, user_id bigint, source string, create_date timestamp_ntz",
    "collection_comments": "id bigint, customer_id bigint, comment_id bigint, dis_head bigint, "
                           "dis_body bigint, dis_sub bigint, callback_date timestamp_ntz, "
                           "ptp_date timestamp_ntz, create_date timestamp_ntz",
    "comment_types": "id bigint, status_id bigint",
    "collection_status": "id bigint, name string",
    "disposition_header": "id bigint, header string",
    "disposition": "id bigint, disposition string",
    "sub_disposition": "id bigint, sub_disposition string",
    "payment_rows": "customer_id string, amt_payment string, create_date string, "
                    "transaction_id string, mode string, month_name string, year string, "
                    "presentation_status string, bounce_reason string, payment_channel string, "
                    "payment_from_customer string, received_date string, remarks string, "
                    "file_name string",
    "ivr_calls": "mobileNumber string, CustomerID string, campaignName string, leadName string, "
                 "attemptNum string, startDate string, answerDate string, endDate string, "
                 "callDuration string, billSeconds string, creditsUsed string, disposition string, "
                 "hangupCause string, hangupCode string, clid string, dtmfTime string, "
                 "voiceFileName string, circle string, operator string, digitsPressed string, "
                 "circuitId string, slaveId string, file_name string",
}

LABEL_TABLES = ("comment_types", "collection_status", "disposition_header", "disposition",
                "sub_disposition")


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """A zero-row table with named, typed columns."""
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame([], st)


class TableFolder:
    """Named access to the source tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def labels(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in LABEL_TABLES}
