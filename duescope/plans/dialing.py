"""Planning and watching the dialer: hours to call, reach over any period, calls and the
notes written during them, and shifts of the answer rate."""

from __future__ import annotations

import datetime as _dt
import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duescope.functions.dates import as_date, lit_date
from duescope.functions.text import stripped_or_null
from duescope.plans.calls import answers_by_hour, ivr_calls_dedup
from duescope.plans.normalize import allocation_keys, label_comments, normalize_calls
from duescope.session import scratch_path
from duescope.sources.increments import add_rows, not_applied, stored_rows
from duescope.sources.stages import stored_once
from duescope.sources.tables import TableFolder

# --------------------------------------------------------------------------- one hour for each customer
#: Customers that are planned together.
PLANNED_TOGETHER = 20_000


def best_plan(scores: np.ndarray, capacity: list[int]) -> np.ndarray:
    """The hour (column) of each customer (row) with the greatest sum of scores and no more
    than ``capacity`` customers in an hour.

    Everyone starts in the best hour. While one is too full, customers move along the
    cheapest chain of hours from it to a free one; so the plan stays the best for the
    places taken."""
    n, hours = scores.shape
    plan = scores.argmax(axis=1)
    room = np.array(capacity) - np.bincount(plan, minlength=hours)
    #: what it costs to move a customer from one hour to another, cheapest first
    moves: list[list[list[tuple[float, int]]]] = [[[] for _ in range(hours)] for _ in range(hours)]
    for a in range(hours):
        here = np.flatnonzero(plan == a)
        for b in range(hours):
            if a != b:
                loss = scores[here, a] - scores[here, b]
                order = np.argsort(loss, kind="stable")
                moves[a][b] = list(zip(loss[order].tolist(), here[order].tolist()))  # sorted, so a heap
    cost = np.full((hours, hours), np.inf)

    def look(a: int) -> None:
        for b, queue in enumerate(moves[a]):
            while queue and plan[queue[0][1]] != a:  # moved on since
                heapq.heappop(queue)
            cost[a, b] = queue[0][0] if queue else np.inf

    for a in range(hours):
        look(a)
    while (room < 0).any():
        reach = np.where(room < 0, 0.0, np.inf)
        before = np.full(hours, -1)
        for _ in range(hours):
            via = reach[:, None] + cost
            source = via.argmin(axis=0)
            shorter = via[source, np.arange(hours)] < reach - 1e-12
            if not shorter.any():
                break
            reach[shorter] = via[source, np.arange(hours)][shorter]
            before[shorter] = source[shorter]
        b = int(np.where(room > 0, reach, np.inf).argmin())
        room[b] -= 1
        while before[b] >= 0:
            a = int(before[b])
            who = moves[a][b][0][1]
            plan[who] = b
            for c in range(hours):
                if c != b:
                    heapq.heappush(moves[b][c], (float(scores[who, b] - scores[who, c]), who))
            look(a)
            look(b)
            b = a
        room[b] += 1
    return plan


def call_hour_plan(allocation: DataFrame, calls: DataFrame, capacity: int | None = None, prior_weight: float = 5.0,
                   together: int = PLANNED_TOGETHER) -> DataFrame:
    """One calling hour for each allocated customer, with its smoothed answer rate, so that
    no hour has more than ``capacity`` customers (default: as even as can be).

    Customers are dealt into blocks at random; each block gets its share of every hour and is
    planned for itself, at best. Blocks of thousands look alike, so little is lost between them."""
    per_hour, rate = answers_by_hour(calls)
    hours = sorted(rate)
    blocks = max(1, round(allocation.count() / together))
    members = allocation.select("customer_id", F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).cast("int").alias("block"))
    sizes = dict(members.groupBy("block").count().collect())  # one row a block
    total = sum(sizes.values())
    if total and not hours:
        raise ValueError("there are no calls to learn calling hours from")
    capacity = -(-total // max(len(hours), 1)) if capacity is None else capacity
    if capacity * len(hours) < total:
        raise ValueError(f"{len(hours)} hours of {capacity} customers are too few for {total}")
    called = per_hour.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", F.struct("a", "s")))).alias("seen"))
    scores = [F.coalesce((F.col("seen")[h]["s"] + prior_weight * rate[h]) / (F.col("seen")[h]["a"] + prior_weight), F.lit(rate[h]))
              for h in hours]
    scored = members.join(called, "customer_id", "left").select("block", "customer_id", F.array(*scores).alias("scores"))
    # the shares of an hour add up to its capacity; staggered by hour, those of a block hold all its customers
    before, taken = {}, 0
    for block in sorted(sizes):
        before[block], taken = taken, taken + sizes[block]

    def place(rows: pa.Table) -> pa.Table:
        low, count = before[rows.column("block")[0].as_py()], len(hours)
        share = [(capacity * (low + rows.num_rows) * count // total + h) // count - (capacity * low * count // total + h) // count
                 for h in range(count)]
        table = np.array(rows.column("scores").to_pylist())
        plan = best_plan(table, share)
        return pa.table({"customer_id": rows.column("customer_id"), "hour": pa.array(np.array(hours)[plan], pa.int32()),
                         "score": table[np.arange(len(plan)), plan]})

    return scored.groupBy("block").applyInArrow(place, "customer_id string, hour int, score double")


# --------------------------------------------------------------------------- reach
REACH_COLUMNS = "day date, campaign string, answered_calls long, customers binary, file_name string"


def add_to_reach(calls: DataFrame, store: str) -> None:
    """Summarise the answered calls of the files that ``store`` lacks, by day and campaign: their
    number and a sketch of their customers. A late file adds summaries to the days it has."""
    new = not_applied(calls, store)
    answered = new.where(F.col("answered") & F.col("customer_id").isNotNull() & F.col("start_ts").isNotNull())
    summaries = answered.groupBy(F.to_date("start_ts").alias("day"), "campaign").agg(
        F.count(F.lit(1)).alias("answered_calls"), F.hll_sketch_agg("customer_id", F.lit(14)).alias("customers"))
    add_rows(summaries.withColumn("file_name", F.lit(None).cast("string")), store, new)


def reach_over_periods(summaries: DataFrame, periods: list[tuple]) -> DataFrame:
    """Answered calls and about how many customers answered, for each ``(first, last)`` day of
    ``periods``, by campaign and over all, from the stored summaries alone."""
    wanted = F.array(*[F.struct(lit_date(a).alias("first_day"), lit_date(b).alias("last_day")) for a, b in periods])
    within = summaries.withColumn("p", F.explode(wanted)).where(F.col("day").between(F.col("p.first_day"), F.col("p.last_day")))
    by_campaign = within.groupBy("p", "campaign").agg(F.sum("answered_calls").alias("answered_calls"),
                                                      F.hll_union_agg("customers").alias("customers"))
    overall = by_campaign.groupBy("p").agg(F.sum("answered_calls").alias("answered_calls"), F.hll_union_agg("customers").alias("customers"))
    rows = by_campaign.withColumn("all_campaigns", F.lit(False)).unionByName(
        overall.withColumns({"all_campaigns": F.lit(True), "campaign": F.lit(None).cast("string")}))
    return rows.select("p.first_day", "p.last_day", "all_campaigns", "campaign", "answered_calls",
                       F.hll_sketch_estimate("customers").cast("double").alias("customers_est"))


# --------------------------------------------------------------------------- notes during calls
def _seconds(ts: F.Column) -> F.Column:
    """Seconds since 1970 of a time without zone."""
    return F.datediff(ts, F.lit(_dt.date(1970, 1, 1))).cast("long") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60 + F.second(ts)


def notes_during_calls(labeled: DataFrame, calls: DataFrame, wrap_up_minutes: int = 10) -> DataFrame:
    """Every note with each call of its customer that was going on, or had ended at most
    ``wrap_up_minutes`` before.

    Calls are filed under the stretches of time that they touch, at most two: a stretch is an
    hour, or twice as long as often as it takes to hold the call. A note looks into its own
    stretch of each length in use. So a busy customer's calls and notes meet in many tasks."""
    # no date lies further off than 10^11 seconds, whatever an export says
    length = F.least(F.coalesce("call_seconds", F.lit(0)), F.lit(10 ** 11)) + 60 * wrap_up_minutes
    spans = calls.where(F.col("customer_id").isNotNull() & F.col("start_ts").isNotNull()).select(
        "customer_id", "campaign", "start_ts", "answered", F.col("disposition").alias("call_disposition"), length.alias("length"),
        _seconds(F.col("start_ts")).alias("first"),
        F.greatest(F.lit(0), F.ceil(F.log2(length / 3_600))).cast("int").alias("level"))
    spans = stored_once(spans, "call-spans")
    levels = [r[0] for r in spans.select("level").distinct().collect()]  # 60 at most
    size = 3_600 * F.pow(F.lit(2.0), F.col("level")).cast("long")
    filed = spans.withColumn("stretch", F.explode(F.sequence(F.floor(F.col("first") / size), F.floor((F.col("first") + F.col("length")) / size))))
    notes = labeled.where(F.col("customer_id").isNotNull() & F.col("comment_date").isNotNull()).select(
        "id", "customer_id", "comment_date", "candidate", _seconds(F.col("comment_date")).alias("at"),
        F.explode(F.array(*[F.lit(x) for x in levels]).cast("array<int>")).alias("level")).withColumn("stretch", F.floor(F.col("at") / size))
    during = (F.col("comment_date") >= F.col("start_ts")) & (
        F.col("comment_date") <= F.col("start_ts") + F.make_dt_interval(secs=F.col("length").cast("decimal(18,6)")))
    return notes.join(filed, ["customer_id", "level", "stretch"]).where(during).select(
        "id", "customer_id", "comment_date", "candidate", "campaign", "start_ts", "answered",
        F.col("call_disposition").alias("disposition"))


# --------------------------------------------------------------------------- shifts of the answer rate
def steady_runs(attempts: np.ndarray, answered: np.ndarray, penalty: float) -> list[int]:
    """Where each run of steady answer rate begins. The runs have the greatest likelihood, less
    ``penalty`` for each; of equal ones the fewest, then those that begin earliest."""
    n, a = np.concatenate([[0], np.cumsum(attempts)]), np.concatenate([[0], np.cumsum(answered)])

    def part(k: np.ndarray, of: np.ndarray) -> np.ndarray:
        return k * np.log(np.maximum(k, 1) / of)

    # from the last day back: the best way to cut the days from each one on
    size = len(attempts)
    best, runs, following = np.zeros(size + 1), np.zeros(size + 1, np.int64), np.zeros(size, np.int64)
    for first in range(size - 1, -1, -1):
        all_, some = n[first + 1:] - n[first], a[first + 1:] - a[first]
        sums = part(some, all_) + part(all_ - some, all_) - penalty + best[first + 1:]
        equal = np.flatnonzero(sums >= sums.max() - 1e-9)
        end = equal[runs[first + 1 + equal].argmin()]  # the first of those with the fewest runs
        best[first], runs[first], following[first] = sums[end], runs[first + 1 + end] + 1, first + 1 + end
    starts, at = [], 0
    while at < size:
        starts.append(at)
        at = int(following[at])
    return starts


def answer_rate_breaks(calls: DataFrame, penalty: float = 8.0) -> DataFrame:
    """Stretches of steady answer rate for each region and operator; each but the first begins
    where the rate shifts. Calls are counted by day first, so a task sees one row a day."""
    daily = calls.where(F.col("start_ts").isNotNull()).groupBy(
        stripped_or_null("circle").alias("circle"), stripped_or_null("operator").alias("operator"), F.to_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("answered").alias("answered"))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        starts = steady_runs(days["attempts"].to_numpy(), days["answered"].to_numpy(), penalty)
        run = np.searchsorted(starts, np.arange(len(days)), side="right")
        out = days.groupby(run).agg(first_day=("day", "first"), last_day=("day", "last"), attempts=("attempts", "sum"), answered=("answered", "sum"))
        return out.assign(circle=days["circle"].iloc[0], operator=days["operator"].iloc[0], answer_rate=out["answered"] / out["attempts"])

    return daily.groupBy("circle", "operator").applyInPandas(
        cut, "circle string, operator string, first_day date, last_day date, attempts long, answered long, answer_rate double")


# --------------------------------------------------------------------------- runners
def run_call_hour_plan(spark: SparkSession, folder: str, capacity: int | None = None) -> DataFrame:
    t = TableFolder(spark, folder)
    return call_hour_plan(allocation_keys(t.allocation_rows), normalize_calls(t.ivr_calls), capacity)


DEFAULT_PERIODS = (("2025-02-15", "2025-02-28"), ("2025-03-01", "2025-03-31"), ("2025-03-08", "2025-03-21"), ("2025-02-15", "2025-03-31"))


def run_reach_over_any_period(spark: SparkSession, folder: str, periods=DEFAULT_PERIODS, store: str | None = None) -> DataFrame:
    """Bring the summaries in ``store`` (default: a new one) up to date and answer from them."""
    store = store or scratch_path(spark, "reach")
    add_to_reach(normalize_calls(TableFolder(spark, folder).ivr_calls), store)
    schema = spark.createDataFrame([], REACH_COLUMNS).schema
    return reach_over_periods(stored_rows(spark, store, schema), [(as_date(a), as_date(b)) for a, b in periods])


def run_notes_during_calls(spark: SparkSession, folder: str, wrap_up_minutes: int = 10) -> DataFrame:
    t = TableFolder(spark, folder)
    return notes_during_calls(label_comments(t.collection_comments, **t.labels()), normalize_calls(ivr_calls_dedup(t.ivr_calls)), wrap_up_minutes)
