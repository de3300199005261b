"""Unwanted calls against SQL, and what copies without identities keep and hide."""

import hmac
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from duescope.plans import compliance
from duescope.plans.normalize import normalize_calls
from duescope.sources.tables import TableFolder
from tests.compare import assert_same, duck, rows_of
from tests.conftest import sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_unwanted_calls(spark, sf):
    folder = sf_dir(sf)
    assert assert_same(compliance.run_calls_after_stop_request(spark, folder), duck(folder), compliance.CALLS_AFTER_STOP_REQUEST_SQL) > 0


def test_stand_ins_are_keyed_hashes(spark):
    df = spark.createDataFrame([("7",), ("é",), (None,)], "k string")
    key = sha256("customer\0s3".encode()).digest()
    assert [r[0] for r in df.select(compliance.stand_in("k", "customer", "s3")).collect()] == [
        hmac.new(key, b"7", sha256).hexdigest(), hmac.new(key, "é".encode(), sha256).hexdigest(), None]


def test_copies_can_be_linked_but_not_traced(spark, scratch):
    folder = sf_dir("sf0.001")
    copy = compliance.run_deidentified_extract(spark, folder, "a secret", f"{scratch}/a")
    calls = normalize_calls(TableFolder(spark, folder).ivr_calls)
    same = [c for c in copy.columns if c not in ("customer_ref", "mobile_ref")]
    assert rows_of(copy.select(same).collect()) == rows_of(calls.select(same).collect())
    for ref, original in (("customer_ref", "customer_id"), ("mobile_ref", "mobile")):
        assert copy.select(F.count_distinct(ref), F.count(ref)).first() == calls.select(F.count_distinct(original), F.count(original)).first()
    logins = spark.read.parquet(f"{scratch}/a/logins")
    assert logins.join(copy, "customer_ref", "left_semi").count() > 0  # numbers and texts have one stand-in
    other = compliance.run_deidentified_extract(spark, folder, "another", f"{scratch}/b")
    assert other.where("customer_ref is not null").join(copy, "customer_ref", "left_semi").count() == 0
    known = {r[0] for r in calls.select("customer_id").union(calls.select("mobile")).distinct().collect()} - {None}
    for name in ("logins", "tickets", "notes", "payments", "calls"):
        table = spark.read.parquet(f"{scratch}/a/{name}")
        texts = [c for c, t in table.dtypes if t == "string"]
        assert not known & {v for r in table.select(texts).collect() for v in r}
