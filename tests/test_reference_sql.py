"""Every job with reference SQL returns the same rows as that SQL, on the
regular tables and on the small tables with nulls and repeated keys."""

import pytest

from courtside.plans import jobs
from courtside.plans.reference_sql import reference_sql, reference_sql_names
from tests.compare import assert_same_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf_dir, duck, name):
    df = getattr(jobs, name)(spark, sf_dir)
    want = duck.execute(reference_sql(name)).fetchall()
    want_cols = [d[0] for d in duck.description]
    assert df.columns == want_cols
    ordered = "ORDER BY" in reference_sql(name).rpartition(")")[2]
    assert_same_rows(df.collect(), want, rel=1e-9, abs_tol=1e-9, ordered=ordered)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    df = getattr(jobs, name)(spark, odd_dir)
    want = duck_odd.execute(reference_sql(name)).fetchall()
    assert_same_rows(df.collect(), want, rel=1e-9, abs_tol=1e-9)
