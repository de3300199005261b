"""Joins of feature tables, lookups and the allocation population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                columns: dict[str, str]) -> DataFrame:
    """Left join that decodes ``fact_key`` through a lookup table, adding
    ``columns`` ({dim column: output name}). The lookup key must be unique, so
    a fact row is never dropped or repeated."""
    d = dim.select(F.col(dim_key).alias("__lk"), *[F.col(c).alias(o) for c, o in columns.items()])
    return fact.join(d, F.col(fact_key) == F.col("__lk"), "left").drop("__lk")


def align_to_allocation(features: DataFrame, allocation: DataFrame | None,
                        key: str = "customer_id") -> DataFrame:
    """One row per allocation key: unallocated customers are dropped and
    inactive ones get nulls. Without an allocation the features pass through."""
    if allocation is None:
        return features
    return allocation.select(key).join(features, key, "left")


def drop_colliding_columns(left: DataFrame, right: DataFrame, key: str = "customer_id") -> DataFrame:
    """Drop right-side non-key columns that the left side already has."""
    shared = [c for c in right.columns if c != key and c in left.columns]
    return right.drop(*shared)


def merge_features(base: DataFrame, tables: list[DataFrame | None],
                   key: str = "customer_id") -> DataFrame:
    """Left-join feature tables onto ``base`` in order, skipping absent ones;
    the first table to supply a column name wins."""
    out = base
    for t in tables:
        if t is None:
            continue
        out = out.join(drop_colliding_columns(out, t, key), key, "left")
    return out
