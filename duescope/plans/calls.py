"""Dialer (automated call) analyses over typed calls.

The dialer table is the largest source and the placeholder key holds a large
share of it, so every per-customer step here is a grouped aggregation
(partial aggregation before the shuffle) or a ``row_number() <= k`` filter,
which Spark limits per group on the map side as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duescope.functions.dates import iso_weekday
from duescope.functions.text import blank_to_null, strip_ws, stripped_or_null
from duescope.operators.conform import IVR_COLUMNS
from duescope.operators.filters import in_calendar_month
from duescope.plans import duckdb_sql as Q
from duescope.plans.normalize import normalize_calls
from duescope.plans.payments import store_verdicts
from duescope.plans.reports import DEFAULT_AS_OF
from duescope.session import scratch_path
from duescope.functions.dates import parse_timestamp
from duescope.functions.keys import normalize_key
from duescope.sources.tables import TableFolder

RAW_CALL_COLUMNS = IVR_COLUMNS + ("file_name",)


def talk_seconds() -> F.Column:
    """Aggregate: talk time of answered calls, 0 when none."""
    return F.coalesce(F.sum(F.when(F.col("answered"), F.col("bill_seconds"))), F.lit(0)).cast("bigint")


# --------------------------------------------------------------------------- quarantine, dedup
def call_rejection_reason() -> F.Column:
    """The first validation rule a raw dialer row breaks, else null."""
    start = parse_timestamp("startDate")
    answer = parse_timestamp("answerDate")
    end = parse_timestamp("endDate")
    return (F.when(normalize_key("CustomerID").isNull(), "missing_key")
            .when(start.isNull(), "bad_start")
            .when(F.coalesce(strip_ws("answerDate") != F.lit(""), F.lit(False)) & answer.isNull(), "bad_answer")
            .when(F.coalesce(end < start, F.lit(False)), "end_before_start")
            .when(blank_to_null("disposition").isNull(), "no_disposition"))


def with_call_verdict(rows: DataFrame) -> DataFrame:
    return rows.select(*RAW_CALL_COLUMNS, call_rejection_reason().alias("reason"))


def ivr_calls_dedup(rows: DataFrame) -> DataFrame:
    """One row per call (equal in all 22 dialer columns, null equal to null),
    with the smallest file name among its copies and the copy count. Calls are dealt out
    before they are grouped: few have copies, so grouping them where they are read
    would sort whole input files for nothing."""
    return (rows.repartition(*IVR_COLUMNS).groupBy(*IVR_COLUMNS)
            .agg(F.min("file_name").alias("file_name"), F.count(F.lit(1)).alias("copies")))


# --------------------------------------------------------------------------- daily and campaign views
def ivr_daily_long(calls: DataFrame) -> DataFrame:
    c = calls.where(F.col("customer_id").isNotNull() & F.col("start_ts").isNotNull())
    return c.groupBy("customer_id", "call_day").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("answered").alias("answered"),
        talk_seconds().alias("talk_seconds"))


def ivr_campaign_daily(calls: DataFrame) -> DataFrame:
    c = calls.where(F.col("start_ts").isNotNull())
    out = c.groupBy("campaign", "call_day").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("answered").alias("answered"),
        F.count_distinct("customer_id").alias("customers"), talk_seconds().alias("talk_seconds"))
    return out.select("campaign", "call_day", "attempts", "answered", "customers",
                      (F.col("answered") / F.col("attempts")).alias("answer_rate"), "talk_seconds")


def ivr_hourly_answer_rate(calls: DataFrame) -> DataFrame:
    c = calls.where(F.col("start_ts").isNotNull())
    out = c.groupBy(iso_weekday("start_ts").alias("weekday"), F.hour("start_ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("answered").alias("answered"))
    return out.withColumn("answer_rate", F.col("answered") / F.col("attempts"))


def ivr_operator_circle_summary(calls: DataFrame) -> DataFrame:
    out = calls.groupBy(stripped_or_null("circle").alias("circle"), stripped_or_null("operator").alias("operator")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("answered").alias("answered"),
        F.avg(F.when(F.col("answered"), F.col("bill_seconds"))).alias("avg_talk_seconds"))
    return out.select("circle", "operator", "attempts", "answered",
                      (F.col("answered") / F.col("attempts")).alias("answer_rate"), "avg_talk_seconds")


def ivr_hangup_breakdown(calls: DataFrame) -> DataFrame:
    """Calls per campaign and hang-up cause with the cause's share. The share
    window runs over the small aggregated table, partitioned by campaign."""
    out = calls.groupBy("campaign", stripped_or_null("hangup_cause").alias("hangup_cause")).agg(
        F.count(F.lit(1)).alias("calls"))
    w = Window.partitionBy("campaign")
    return out.withColumn("share", F.col("calls") / F.sum("calls").over(w))


def ivr_attempts_to_first_answer(calls: DataFrame) -> DataFrame:
    """Attempts before the first answered call per customer and month.

    Calls are compared with the first answer of their own day, so a placeholder
    customer with a large part of all calls is dealt out by day; the month adds up
    at most 31 rows."""
    c = (calls.where(F.col("customer_id").isNotNull() & F.col("start_ts").isNotNull())
         .select("customer_id", F.to_date("start_ts").alias("day"), "start_ts", "answered"))
    answer = F.min(F.when(F.col("answered"), F.col("start_ts"))).over(Window.partitionBy("customer_id", "day"))
    daily = c.withColumn("answer_ts", answer).groupBy("customer_id", "day").agg(
        F.first("answer_ts").alias("answer_ts"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("start_ts") < F.col("answer_ts")).alias("n_before"))
    first = daily.groupBy("customer_id", F.trunc("day", "MM").alias("month")).agg(
        F.min("answer_ts").alias("first_answer_ts"), F.sum("n").alias("attempts"),
        F.collect_list(F.struct("day", "n", "n_before")).alias("days"))
    first_day = F.to_date("first_answer_ts")
    before = F.aggregate("days", F.lit(0).cast("bigint"), lambda total, d: total + F.when(d["day"] < first_day, d["n"]).when(
        d["day"] == first_day, d["n_before"]).otherwise(0))
    return first.select(
        "customer_id", "month", "first_answer_ts",
        F.when(F.col("first_answer_ts").isNull(), F.col("attempts")).otherwise(before).alias("attempts_before_answer"),
        "attempts")


def most_dialed_customers(calls: DataFrame, as_of=DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """Top ``k`` customers by call attempts in as_of's month (ties by key).
    The limit is the feature: Spark keeps a per-partition top-k before merging."""
    c = calls.where(F.col("customer_id").isNotNull() & in_calendar_month("start_ts", as_of))
    agg = c.groupBy("customer_id").agg(F.count(F.lit(1)).alias("attempts"), F.count_if("answered").alias("answered"))
    top = agg.orderBy(F.desc("attempts"), F.asc("customer_id")).limit(k)
    w = Window.orderBy(F.desc("attempts"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "attempts", "answered")


def shared_phone_numbers(calls: DataFrame) -> DataFrame:
    """Numbers dialed for two or more customers. Calls are first reduced to
    distinct (number, customer) pairs with counts."""
    pairs = (calls.where(F.col("mobile").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("mobile", "customer_id").agg(F.count(F.lit(1)).alias("n")))
    out = pairs.groupBy("mobile").agg(F.count(F.lit(1)).alias("customer_count"),
                                      F.array_sort(F.collect_list("customer_id")).alias("customers"),
                                      F.sum("n").alias("calls"))
    return out.where(F.col("customer_count") >= 2)


# --------------------------------------------------------------------------- sketches and samples
def approx_distinct_callers(calls: DataFrame, lg_size: int = 14) -> DataFrame:
    """Distinct customers per campaign and day from a sketch of ``2^lg_size`` slots,
    exact for small groups: bounded memory, mergeable across partitions."""
    c = calls.where(F.col("start_ts").isNotNull())
    out = c.groupBy("campaign", "call_day").agg(
        F.count(F.lit(1)).alias("attempts"), F.hll_sketch_agg("customer_id", F.lit(lg_size)).alias("sketch"))
    return out.select("campaign", "call_day", "attempts",
                      F.hll_sketch_estimate("sketch").cast("double").alias("customers_est"))


def approx_talk_time_quantiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    c = calls.where(F.col("answered") & F.col("bill_seconds").isNotNull())
    q = F.percentile_approx(F.col("bill_seconds").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = c.groupBy("campaign").agg(F.count(F.lit(1)).alias("answered_calls"), q.alias("q"))
    return out.select("campaign", "answered_calls", *[F.col("q")[i].alias(n) for i, n in
                                                      enumerate(("p50", "p90", "p99"))])


def heavy_hitter_numbers(calls: DataFrame, phi: float = 0.001, eps: float = 0.0002) -> DataFrame:
    """Numbers taking at least ``phi`` of all dial attempts, and none below
    ``phi - eps``, with counts that are off by less than ``eps`` of all attempts.

    One pass with a mergeable frequent-items sketch, whose error is 3.5 attempts
    in each ``tracked``; it is sized for half of ``eps``."""
    tracked = int(7 / eps) + 1
    top = F.expr(f"approx_top_k(mobile, {int(1 / (phi - eps)) + 1}, {tracked})")
    found = calls.where(F.col("mobile").isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    share = F.col("count") / F.col("total")
    return found.select("total", F.inline("top")).where(share >= phi - eps / 2).select(
        F.col("item").alias("mobile"), F.col("count").cast("double").alias("calls_est"), share.alias("share_est"))


def call_audit_sample(calls: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """A reproducible uniform sample of up to ``k`` answered calls per campaign
    and day. Each row gets a seeded hash of its content and of its number among
    equal rows as a random key, so that copies are drawn apart from each other,
    and the ``k`` smallest keys per group are kept; Spark applies the
    ``row_number() <= k`` limit per group before the shuffle."""
    c = calls.where(F.col("answered") & F.col("start_ts").isNotNull())
    c = c.withColumn("__content", F.xxhash64(F.lit(seed), *[F.col(x) for x in c.columns]))
    copy = F.row_number().over(Window.partitionBy("__content").orderBy("start_ts"))
    c = c.withColumn("__k", F.xxhash64("__content", copy))
    w = Window.partitionBy("campaign", "call_day").orderBy("__k")
    picked = c.withColumn("__n", F.row_number().over(w)).where(F.col("__n") <= k)
    return picked.select("campaign", "call_day", "customer_id", "mobile", "start_ts", "bill_seconds",
                         F.col("voice_file"))


# --------------------------------------------------------------------------- dialing hour
def answers_by_hour(calls: DataFrame) -> tuple[DataFrame, dict[int, float]]:
    """Attempts ``a`` and answers ``s`` of each customer and hour of day, and the
    overall answer rate of each hour."""
    c = (calls.where(F.col("customer_id").isNotNull() & F.col("start_ts").isNotNull())
         .withColumn("hour", F.hour("start_ts").cast("int")))
    per_ch = c.groupBy("customer_id", "hour").agg(F.count(F.lit(1)).alias("a"), F.count_if("answered").alias("s"))
    hours = per_ch.groupBy("hour").agg((F.sum("s") / F.sum("a")).alias("r")).collect()
    return per_ch, {r["hour"]: float(r["r"]) for r in hours}


def best_hour_to_call(calls: DataFrame, prior_weight: float = 5.0) -> DataFrame:
    """Each customer's dialing hour with the best smoothed answer rate.

    score(c, h) = (answered(c, h) + w r(h)) / (attempts(c, h) + w), r(h)
    being the overall answer rate of hour h. Hours the customer was never
    called score r(h), so the best of them is the first hour of the global
    ranking that the customer has no calls in; the ranking has at most 24
    entries and is passed to the executors as a literal array."""
    per_ch, rate = answers_by_hour(calls)
    ranked = sorted(rate, key=lambda h: (-rate[h], h))
    rate_map = F.create_map(*[x for h in sorted(rate) for x in (F.lit(h), F.lit(rate[h]))])
    w = prior_weight
    scored = per_ch.withColumn("score", (F.col("s") + F.lit(w) * rate_map[F.col("hour")]) / (F.col("a") + F.lit(w)))
    per_c = scored.groupBy("customer_id").agg(
        F.min_by(F.struct("hour", "score"), F.struct(-F.col("score"), F.col("hour"))).alias("best"),
        F.collect_set("hour").alias("called"), F.sum("a").alias("attempts"))
    ranked_arr = F.array(*[F.lit(h) for h in ranked])
    free = F.filter(ranked_arr, lambda h: ~F.array_contains(F.col("called"), h))
    free_hour = F.get(free, 0)
    free_score = rate_map[free_hour]
    take_free = free_hour.isNotNull() & ((free_score > F.col("best.score"))
                                         | ((free_score == F.col("best.score")) & (free_hour < F.col("best.hour"))))
    return per_c.select(
        "customer_id",
        F.when(take_free, free_hour).otherwise(F.col("best.hour")).cast("int").alias("best_hour"),
        F.when(take_free, free_score).otherwise(F.col("best.score")).cast("double").alias("best_score"),
        F.col("attempts").cast("bigint"))


# --------------------------------------------------------------------------- identity clusters
def phone_identity_clusters(calls: DataFrame) -> DataFrame:
    """Customers linked through shared dialed numbers, directly or in chains.
    The cluster id is the least customer key of the component."""
    from duescope.operators.graph import connected_components

    dialed = (calls.where(F.col("customer_id").isNotNull() & F.col("mobile").isNotNull())
              .select("customer_id", "mobile").distinct())
    # each number links its customers to the least of them, so links never outnumber rows
    least = dialed.groupBy("mobile").agg(F.min("customer_id").alias("least"))
    labels = connected_components(dialed.join(least, "mobile"), "customer_id", "least").toDF("customer_id", "cluster_id")
    # counted per least customer first: a large cluster meets in one task as a few partial sums
    members = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    numbers = (least.groupBy(F.col("least").alias("customer_id")).agg(F.count(F.lit(1)).alias("n"))
               .join(labels, "customer_id").groupBy("cluster_id").agg(F.sum("n").alias("mobiles")))
    return (labels.join(members, "cluster_id").join(numbers, "cluster_id")
            .select("customer_id", "cluster_id", "cluster_size", "mobiles"))


# --------------------------------------------------------------------------- runners
def _calls(spark, folder) -> DataFrame:
    return normalize_calls(TableFolder(spark, folder).ivr_calls)


def run_ivr_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Check every dialer row and store the outcome in ``out_dir`` (default: a
    new folder); returns the quarantined rows."""
    checked = with_call_verdict(TableFolder(spark, folder).ivr_calls)
    return store_verdicts(checked, out_dir or scratch_path(spark, "calls-checked"))


def run_ivr_calls_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return ivr_calls_dedup(TableFolder(spark, folder).ivr_calls)


def run_ivr_daily_long(spark: SparkSession, folder: str) -> DataFrame:
    return ivr_daily_long(_calls(spark, folder))


def run_ivr_campaign_daily(spark: SparkSession, folder: str) -> DataFrame:
    return ivr_campaign_daily(_calls(spark, folder))


def run_ivr_hourly_answer_rate(spark: SparkSession, folder: str) -> DataFrame:
    return ivr_hourly_answer_rate(_calls(spark, folder))


def run_ivr_operator_circle_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ivr_operator_circle_summary(_calls(spark, folder))


def run_ivr_hangup_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return ivr_hangup_breakdown(_calls(spark, folder))


def run_ivr_attempts_to_first_answer(spark: SparkSession, folder: str) -> DataFrame:
    return ivr_attempts_to_first_answer(_calls(spark, folder))


def run_most_dialed_customers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    return most_dialed_customers(_calls(spark, folder), as_of, k)


def run_shared_phone_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return shared_phone_numbers(_calls(spark, folder))


def run_approx_distinct_callers(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_callers(_calls(spark, folder))


def run_approx_talk_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_talk_time_quantiles(_calls(spark, folder))


def run_heavy_hitter_numbers(spark: SparkSession, folder: str, phi: float = 0.001,
                             eps: float = 0.0002) -> DataFrame:
    return heavy_hitter_numbers(_calls(spark, folder), phi, eps)


def run_call_audit_sample(spark: SparkSession, folder: str, k: int = 20, seed: int = 7) -> DataFrame:
    calls = normalize_calls(TableFolder(spark, folder).ivr_calls, with_voice_file=True)
    return call_audit_sample(calls, k, seed)


def run_phone_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return phone_identity_clusters(_calls(spark, folder))


def run_best_hour_to_call(spark: SparkSession, folder: str) -> DataFrame:
    return best_hour_to_call(_calls(spark, folder))


# ----------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect, default parameters).
_TC = Q.CALLS_TYPED
_STRIP_NULL = Q.stripped_null

IVR_QUARANTINE_SQL = f"""
SELECT * FROM (SELECT *, CASE
  WHEN {Q.key('CustomerID')} IS NULL THEN 'missing_key'
  WHEN {Q.ts('startDate')} IS NULL THEN 'bad_start'
  WHEN coalesce({Q.strip('answerDate')} <> '', false) AND {Q.ts('answerDate')} IS NULL THEN 'bad_answer'
  WHEN coalesce({Q.ts('endDate')} < {Q.ts('startDate')}, false) THEN 'end_before_start'
  WHEN {Q.blank_null('disposition')} IS NULL THEN 'no_disposition' END AS reason FROM ivr_calls)
WHERE reason IS NOT NULL"""

IVR_CALLS_DEDUP_SQL = f"""
SELECT {', '.join(IVR_COLUMNS)}, min(file_name) AS file_name, count(*) AS copies
FROM ivr_calls GROUP BY ALL"""

IVR_DAILY_LONG_SQL = f"""
SELECT customer_id, call_day, count(*) AS attempts, count(*) FILTER (WHERE answered) AS answered,
       coalesce(sum(bill_seconds) FILTER (WHERE answered), 0) AS talk_seconds
FROM ({_TC}) WHERE customer_id IS NOT NULL AND start_ts IS NOT NULL GROUP BY 1, 2"""

IVR_CAMPAIGN_DAILY_SQL = f"""
SELECT campaign, call_day, count(*) AS attempts, count(*) FILTER (WHERE answered) AS answered,
       count(DISTINCT customer_id) AS customers, (count(*) FILTER (WHERE answered)) / count(*) AS answer_rate,
       coalesce(sum(bill_seconds) FILTER (WHERE answered), 0) AS talk_seconds
FROM ({_TC}) WHERE start_ts IS NOT NULL GROUP BY 1, 2"""

IVR_HOURLY_ANSWER_RATE_SQL = f"""
SELECT isodow(start_ts) AS weekday, hour(start_ts) AS hour, count(*) AS attempts,
       count(*) FILTER (WHERE answered) AS answered, (count(*) FILTER (WHERE answered)) / count(*) AS answer_rate
FROM ({_TC}) WHERE start_ts IS NOT NULL GROUP BY 1, 2"""

IVR_OPERATOR_CIRCLE_SUMMARY_SQL = f"""
SELECT {_STRIP_NULL('circle')} AS circle, {_STRIP_NULL('operator')} AS operator, count(*) AS attempts,
       count(*) FILTER (WHERE answered) AS answered, (count(*) FILTER (WHERE answered)) / count(*) AS answer_rate,
       avg(bill_seconds) FILTER (WHERE answered) AS avg_talk_seconds
FROM ({_TC}) GROUP BY 1, 2"""

IVR_HANGUP_BREAKDOWN_SQL = f"""
SELECT campaign, hangup_cause, calls, calls / sum(calls) OVER (PARTITION BY campaign) AS share FROM (
  SELECT campaign, {_STRIP_NULL('hangup_cause')} AS hangup_cause, count(*) AS calls FROM ({_TC}) GROUP BY 1, 2)"""

IVR_ATTEMPTS_TO_FIRST_ANSWER_SQL = f"""
WITH c AS (SELECT customer_id, date_trunc('month', start_ts)::DATE AS month, start_ts, answered
           FROM ({_TC}) WHERE customer_id IS NOT NULL AND start_ts IS NOT NULL),
f AS (SELECT customer_id, month, min(start_ts) FILTER (WHERE answered) AS first_answer_ts, count(*) AS attempts
      FROM c GROUP BY 1, 2)
SELECT f.customer_id, f.month, f.first_answer_ts,
       CASE WHEN f.first_answer_ts IS NULL THEN f.attempts
            ELSE (SELECT count(*) FROM c WHERE c.customer_id = f.customer_id AND c.month = f.month
                                           AND c.start_ts < f.first_answer_ts) END AS attempts_before_answer,
       f.attempts
FROM f"""

MOST_DIALED_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, customer_id) AS INTEGER) AS rank, customer_id, attempts, answered
FROM (SELECT customer_id, count(*) AS attempts, count(*) FILTER (WHERE answered) AS answered
      FROM ({_TC}) WHERE customer_id IS NOT NULL AND start_ts >= TIMESTAMP '2025-03-01' AND start_ts < TIMESTAMP '2025-04-01'
      GROUP BY 1 ORDER BY attempts DESC, customer_id LIMIT 100)"""

SHARED_PHONE_NUMBERS_SQL = f"""
SELECT mobile, count(DISTINCT customer_id) AS customer_count, list_sort(list_distinct(list(customer_id))) AS customers,
       count(*) AS calls
FROM ({_TC}) WHERE mobile IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2"""

BEST_HOUR_TO_CALL_SQL = f"""
WITH c AS (SELECT customer_id, hour(start_ts) AS hour, answered FROM ({_TC})
           WHERE customer_id IS NOT NULL AND start_ts IS NOT NULL),
r AS (SELECT hour, (count(*) FILTER (WHERE answered)) / count(*) AS r FROM c GROUP BY 1),
cust AS (SELECT customer_id, count(*) AS attempts FROM c GROUP BY 1),
ch AS (SELECT customer_id, hour, count(*) AS a, count(*) FILTER (WHERE answered) AS s FROM c GROUP BY 1, 2),
s AS (SELECT cust.customer_id, r.hour, (coalesce(ch.s, 0) + 5 * r.r) / (coalesce(ch.a, 0) + 5) AS score
      FROM cust CROSS JOIN r LEFT JOIN ch ON ch.customer_id = cust.customer_id AND ch.hour = r.hour)
SELECT s.customer_id, arg_min(s.hour, (-s.score, s.hour)) AS best_hour, max(s.score) AS best_score,
       any_value(cust.attempts) AS attempts
FROM s JOIN cust USING (customer_id) GROUP BY 1"""
