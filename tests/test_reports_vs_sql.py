"""Each query with a reference SQL statement matches it on two table sets."""

import os

import pytest

from tests.compare import assert_same
from viralytics import jobs
from viralytics.operators import sql as reference_sql

DATA_ROOT = os.environ["TEST_DATA_DIR"]

# Every query with a reference statement; the job is ``jobs.<name>_job``.
JOBS = {name: getattr(jobs, f"{name}_job") for name in reference_sql.names()}

# Results that follow arrival order when snapshots of an id disagree.
ARRIVAL_ORDER_DEPENDENT = {"stream_hourly_activity"}

DIRS = [os.path.join(DATA_ROOT, "sf0.01"), os.path.join(DATA_ROOT, "odd")]


@pytest.mark.parametrize("data_dir", DIRS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, name, data_dir):
    if not os.path.isdir(data_dir):
        pytest.skip("table set not present")
    if name in ARRIVAL_ORDER_DEPENDENT and data_dir.endswith("odd"):
        pytest.skip("snapshots of one id disagree on creation time; the first seen depends on arrival order")
    df = JOBS[name](spark, data_dir)
    assert_same(df, reference_sql.load(name), data_dir)
