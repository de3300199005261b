"""The daily reports agree with their plain-SQL statements run in DuckDB."""

import pytest

from duescope.plans import daily as D
from tests.compare import assert_same, duck
from tests.conftest import sf_dir

CASES = [
    ("allocation", D.run_allocation_extract, D.ALLOCATION_KEYS_SQL),
    ("app_login", D.run_app_login_report, D.APP_LOGIN_REPORT_SQL),
    ("tickets", D.run_tickets_report, D.TICKETS_REPORT_SQL),
    ("payments", D.run_payments_report, D.PAYMENTS_REPORT_SQL),
    ("comments", D.run_comments_report, D.COMMENTS_REPORT_SQL),
    ("comments_labeled", D.run_comments_labeled, D.COMMENTS_LABELED_SQL),
    ("payments_normalize", D.run_payments_normalize, D.PAYMENTS_NORMALIZED_SQL),
    ("calls_normalize", D.run_ivr_calls_normalize, D.CALLS_NORMALIZED_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf, name, job, sql):
    folder = sf_dir(sf)
    n = assert_same(job(spark, folder), duck(folder), sql)
    assert n > 0
