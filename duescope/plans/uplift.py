"""How much the answered calls of each campaign raise the chance of payment.

Customers who answer differ from those who don't: they may well have paid anyway. So each
campaign's customers are compared with what the same customers would have done without an
answered call. Two models stand in for that: one of payment without a call, one of who gets
which campaign's call. The estimate is right if either is, and each customer is judged by
models fitted to others.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duescope.functions.dates import as_date, day_start, lit_ts
from duescope.plans.models import PAY_FEATURES, daily_activity, paid_within, payment_features_at
from duescope.plans.normalize import allocation_keys, label_comments, normalize_calls, normalize_payments
from duescope.plans.payments import is_bounced
from duescope.plans.reports import DEFAULT_AS_OF
from duescope.sources.stages import stored_once
from duescope.sources.tables import TableFolder

UPLIFT = ("campaign string, customers long, paid_share double, expected_share double, uplift double, std_error double, "
          "plain_difference double")


def treatment_effects(customers: DataFrame, features: list[str], folds: int = 2) -> DataFrame:
    """For each ``campaign`` (null: none) of ``customers``: how many it reached, the share that
    paid (``label`` 1), the share expected of them without a call, and the difference with its
    standard error. ``plain_difference`` is the one to all customers without a call.

    A campaign that no customer of another fold had, or a table without untreated customers,
    can't be judged: such campaigns have null estimates."""
    spark = customers.sparkSession
    names = sorted(r[0] for r in customers.where("campaign is not null").select("campaign").distinct().collect())
    arm = F.coalesce(F.array_position(F.array(*[F.lit(n) for n in names]).cast("array<string>"), F.col("campaign")), F.lit(0))
    units = stored_once(VectorAssembler(inputCols=features, outputCol="x", handleInvalid="keep").transform(
        customers.select("campaign", F.col("label").cast("double").alias("label"), arm.cast("double").alias("arm"),
                         F.pmod(F.xxhash64("customer_id"), F.lit(folds)).alias("fold"), *features)).drop(*features), "uplift-units")
    counts = {(r["arm"], r["fold"]): r["count"] for r in units.groupBy("arm", "fold").count().collect()}
    if not names or any(sum(n for (a, f), n in counts.items() if a == 0 and f != fold) == 0 for fold in range(folds)):
        return spark.createDataFrame([(n, sum(c for (a, _), c in counts.items() if a == i), *[None] * 5)
                                      for i, n in enumerate(names, 1)], UPLIFT)
    judged = []
    for fold in range(folds):
        others = units.where(F.col("fold") != fold)
        pays = LogisticRegression(featuresCol="x", regParam=1e-3, probabilityCol="pays", rawPredictionCol="r1", predictionCol="p1")
        gets = LogisticRegression(featuresCol="x", labelCol="arm", regParam=1e-3, family="multinomial", probabilityCol="gets",
                                  rawPredictionCol="r2", predictionCol="p2")
        own = pays.fit(others.where("arm = 0")).transform(units.where(F.col("fold") == fold))
        judged.append(gets.fit(others).transform(own).select(
            "arm", "label", F.coalesce(F.get(vector_to_array("pays"), F.lit(1)), F.lit(0.0)).alias("expected"),
            vector_to_array("gets").alias("gets")))
    rows = reduce(DataFrame.union, judged).withColumn("beyond", F.col("label") - F.col("expected"))
    # customers without a call stand for those of a campaign as far as they resemble them
    likeness = F.transform(F.sequence(F.lit(1), F.lit(len(names))), lambda a: F.struct(
        a.cast("double").alias("arm"), (F.coalesce(F.get("gets", a), F.lit(0.0)) / F.greatest(F.get("gets", F.lit(0)), F.lit(0.01))).alias("weight")))
    treated = rows.where("arm > 0").groupBy("arm").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("paid"), F.sum("beyond").alias("s"), F.sum(F.col("beyond") ** 2).alias("q"))
    untreated = rows.where("arm = 0").select("beyond", F.inline(likeness)).groupBy("arm").agg(
        F.sum("weight").alias("w"), F.sum(F.col("weight") * F.col("beyond")).alias("ws"), F.sum((F.col("weight") * F.col("beyond")) ** 2).alias("wq"))
    plain = rows.where("arm = 0").agg(F.avg("label")).first()[0]
    # weights that add up to the number of treated customers
    scale = F.col("n") / F.col("w")
    uplift = F.when(F.col("w") > 0, (F.col("s") - scale * F.col("ws")) / F.col("n"))
    spread = F.col("q") - F.col("s") ** 2 / F.col("n") + scale ** 2 * F.col("wq")
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("arm").cast("int"))
    return treated.join(untreated, "arm").select(
        name.alias("campaign"), F.col("n").alias("customers"), F.col("paid").alias("paid_share"), (F.col("paid") - uplift).alias("expected_share"),
        uplift.alias("uplift"), (F.sqrt(spread) / F.col("n")).alias("std_error"), (F.col("paid") - F.lit(plain)).alias("plain_difference"))


def campaign_of_answers(calls: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """The campaign of each customer's first answered call from ``first`` to ``last``."""
    inside = (F.col("start_ts") >= lit_ts(day_start(first))) & (F.col("start_ts") < lit_ts(day_start(last + _dt.timedelta(1))))
    return calls.where(F.col("answered") & F.col("customer_id").isNotNull() & inside).groupBy("customer_id").agg(
        F.min_by(F.coalesce("campaign", F.lit("(none named)")), F.struct("start_ts", "campaign")).alias("campaign"))


def campaign_uplift(allocation: DataFrame, payments: DataFrame, logins: DataFrame, calls: DataFrame, labeled: DataFrame,
                    as_of=DEFAULT_AS_OF, call_days: int = 7, horizon: int = 14) -> DataFrame:
    """Effects on payment within ``horizon`` days, of calls answered in the ``call_days`` days before
    those. Customers are compared by what was known of them before the calls."""
    # several steps look at these, and typing the exports is most of the work
    calls = stored_once(calls.select("customer_id", "campaign", "start_ts", "answered"), "uplift-calls")
    payments = stored_once(payments, "uplift-payments")
    last = as_date(as_of) - _dt.timedelta(horizon)
    first = last - _dt.timedelta(call_days - 1)
    before = payment_features_at(allocation, daily_activity(payments, logins, calls, labeled), first - _dt.timedelta(1), horizon)
    received = payments.where((F.col("amount") > 0) & ~is_bounced()).select("customer_id", F.col("latest_date").alias("day"))
    paid = paid_within(allocation, received, last, horizon)
    customers = before.join(paid, "customer_id").join(campaign_of_answers(calls, first, last), "customer_id", "left")
    return treatment_effects(customers, PAY_FEATURES)


def run_campaign_uplift(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = TableFolder(spark, folder)
    return campaign_uplift(allocation_keys(t.allocation_rows), normalize_payments(t.payment_rows), t.device_logins,
                           normalize_calls(t.ivr_calls), label_comments(t.collection_comments, **t.labels()), as_of)
