"""Agent-note (comment) analyses over labelled notes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duescope.functions.dates import as_date, day_start, lit_ts
from duescope.operators.aggregates import latest_value
from duescope.operators.running import consecutive_pairs
from duescope.plans import duckdb_sql as Q
from duescope.plans.normalize import allocation_keys, label_comments
from duescope.plans.reports import DEFAULT_AS_OF
from duescope.sources.tables import TableFolder


def disposition_transitions(labeled: DataFrame) -> DataFrame:
    """Counts of consecutive outcome pairs per customer (ordered by note time,
    then id)."""
    c = labeled.where(F.col("customer_id").isNotNull() & F.col("comment_date").isNotNull())
    pairs = consecutive_pairs(c, "customer_id", "comment_date", "id", "candidate")
    return (pairs.groupBy(F.col("previous").alias("from_label"), F.col("next").alias("to_label"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("customer_id").alias("customers")))


def disposition_daily_mix(labeled: DataFrame) -> DataFrame:
    c = labeled.where(F.col("comment_date").isNotNull())
    out = c.groupBy(F.to_date("comment_date").alias("day"), "candidate").agg(
        F.count(F.lit(1)).alias("comments"), F.count_distinct("customer_id").alias("customers"))
    w = Window.partitionBy("day")
    return out.withColumn("share", F.col("comments") / F.sum("comments").over(w))


def absorption_probabilities(states: list, counts: dict, target="Paid") -> dict:
    """Probability of eventually reaching ``target`` from each state of a
    Markov chain given by observed transition counts. ``target`` and states
    without outgoing pairs are absorbing. Returns the least non-negative
    solution: states that cannot reach ``target`` get 0, the rest solve a
    linear system."""
    out_total = {s: 0 for s in states}
    for (a, _b), n in counts.items():
        out_total[a] += n
    absorbing = {s for s in states if s == target or out_total[s] == 0}
    # states that can reach the target through transient states
    preds: dict = {s: set() for s in states}
    for (a, b), n in counts.items():
        if n > 0 and a not in absorbing:
            preds[b].add(a)
    reach = set()
    frontier = [target] if target in preds else []
    while frontier:
        s = frontier.pop()
        for p in preds[s]:
            if p not in reach:
                reach.add(p)
                frontier.append(p)
    p = {s: (1.0 if s == target else 0.0) for s in states}
    live = [s for s in states if s in reach and s not in absorbing]
    if live:
        idx = {s: i for i, s in enumerate(live)}
        a = np.eye(len(live))
        b = np.zeros(len(live))
        for (x, y), n in counts.items():
            if x not in idx:
                continue
            pr = n / out_total[x]
            if y in idx:
                a[idx[x], idx[y]] -= pr
            elif y == target:
                b[idx[x]] += pr
        sol = np.linalg.solve(a, b)
        for s, i in idx.items():
            p[s] = float(min(max(sol[i], 0.0), 1.0))
    return p


def disposition_absorption(spark: SparkSession, transitions: DataFrame, target: str = "Paid") -> DataFrame:
    """For each outcome label, the probability of eventually reaching 'Paid'.

    The transition table is aggregated on the cluster; its size is bounded by
    the square of the fixed label vocabulary, so it is solved in memory on the
    driver."""
    rows = transitions.select("from_label", "to_label", "transitions").collect()
    counts = {(r["from_label"], r["to_label"]): int(r["transitions"]) for r in rows}
    states = sorted({s for pair in counts for s in pair}, key=lambda s: (s is None, s or ""))
    p = absorption_probabilities(states, counts, target)
    out_total = {s: 0 for s in states}
    for (a, _b), n in counts.items():
        out_total[a] += n
    data = [(s, out_total[s], p[s]) for s in states]
    return spark.createDataFrame(data, "state string, out_transitions bigint, p_paid double")


def callback_due_worklist(allocation: DataFrame, labeled: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Allocated customers whose newest note with a call-back (written before
    as_of) agreed a call-back on as_of."""
    start = day_start(as_of)
    c = labeled.where(F.col("customer_id").isNotNull() & F.col("callback_date").isNotNull()
                      & (F.col("comment_date") < lit_ts(start)))
    latest = c.groupBy("customer_id").agg(latest_value(
        F.struct("id", "callback_date", "disposition", "sub_disposition"), "comment_date", "id").alias("r"))
    due = latest.where(F.to_date("r.callback_date") == F.lit(as_date(as_of)))
    due = due.join(allocation.select("customer_id"), "customer_id", "left_semi")
    return due.select("customer_id", F.col("r.id").alias("comment_id"), F.col("r.callback_date").alias("callback_date"),
                      F.col("r.disposition").alias("disposition"), F.col("r.sub_disposition").alias("sub_disposition"))


# --------------------------------------------------------------------------- runners
def _labeled(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return label_comments(t.collection_comments, **t.labels())


def run_disposition_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return disposition_transitions(_labeled(spark, folder))


def run_disposition_daily_mix(spark: SparkSession, folder: str) -> DataFrame:
    return disposition_daily_mix(_labeled(spark, folder))


def run_disposition_absorption(spark: SparkSession, folder: str) -> DataFrame:
    return disposition_absorption(spark, run_disposition_transitions(spark, folder))


def run_callback_due_worklist(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = TableFolder(spark, folder)
    return callback_due_worklist(allocation_keys(t.allocation_rows), _labeled(spark, folder), as_of)


# ----------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect, default parameters).
DISPOSITION_TRANSITIONS_SQL = f"""
WITH c AS (SELECT customer_id, candidate,
                  lag(candidate) OVER (PARTITION BY customer_id ORDER BY comment_date, id) AS prev,
                  row_number() OVER (PARTITION BY customer_id ORDER BY comment_date, id) AS rn
           FROM ({Q.COMMENTS_LABELED}) WHERE customer_id IS NOT NULL AND comment_date IS NOT NULL)
SELECT prev AS from_label, candidate AS to_label, count(*) AS transitions, count(DISTINCT customer_id) AS customers
FROM c WHERE rn > 1 GROUP BY 1, 2"""

DISPOSITION_DAILY_MIX_SQL = f"""
SELECT day, candidate, comments, customers, comments / sum(comments) OVER (PARTITION BY day) AS share FROM (
  SELECT CAST(comment_date AS DATE) AS day, candidate, count(*) AS comments, count(DISTINCT customer_id) AS customers
  FROM ({Q.COMMENTS_LABELED}) WHERE comment_date IS NOT NULL GROUP BY 1, 2)"""

CALLBACK_DUE_WORKLIST_SQL = f"""
WITH a AS ({Q.ALLOCATION_KEYS}),
c AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY comment_date DESC, id DESC) AS rn
      FROM ({Q.COMMENTS_LABELED})
      WHERE customer_id IS NOT NULL AND callback_date IS NOT NULL AND comment_date < TIMESTAMP '2025-03-20')
SELECT c.customer_id, c.id AS comment_id, c.callback_date, c.disposition, c.sub_disposition
FROM c JOIN a USING (customer_id) WHERE c.rn = 1 AND CAST(c.callback_date AS DATE) = DATE '2025-03-20'"""
