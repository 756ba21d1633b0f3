"""The monthly refresh: reports from per-month partials equal the same reports over
all months at once, also when the months arrive in two separate refresh runs."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from viralytics.operators import virality
from viralytics.operators.clean import clean_posts
from viralytics.plans import refresh, reports
from viralytics.sources import ingest
from viralytics.sources.tables import read_comments, read_submissions

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def _same(got, want):
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)


def test_refresh_in_two_runs_equals_reports_over_all_months(spark):
    data = os.path.join(DATA_ROOT, "odd")
    posts, comments = read_submissions(spark, data), read_comments(spark, data)
    months = sorted(
        r[0] for r in posts.select((F.col("yyyy") * 100 + F.col("mm")).alias("k")).where("k IS NOT NULL").distinct().collect()
    )
    mid = months[len(months) // 2]
    key = F.col("yyyy") * 100 + F.col("mm")
    state = os.path.join(tempfile.mkdtemp(prefix="refresh-test-"), "state")

    refresh.incremental_monthly_refresh(spark, posts.where(key <= mid), comments.where(key <= mid), state)
    log = refresh.incremental_monthly_refresh(spark, posts, comments, state)

    finished = {(r["yyyy"], r["mm"], r["step"]) for r in log.collect()}
    for m in months:
        for step in refresh.MONTH_STEPS:
            assert (m // 100, m % 100, step) in finished

    good = clean_posts(ingest.read_good(spark, os.path.join(state, "ingested_submissions"), "submissions"))
    direct = dict(reports.report_builders(good)) | {"hour_weekday_heatmap": virality.hour_weekday_heatmap(good)}
    for name, want in direct.items():
        want = reports.as_csv(want)
        written = spark.read.schema(want.schema).option("header", True).csv(os.path.join(state, "reports", name))
        _same(written, want)

    partials = spark.read.parquet(os.path.join(state, "partials"))
    small = refresh.reports_from_partials(partials, min_posts=5)["community_virality_absolute"]
    want = virality.community_virality_absolute(good, min_posts=5)
    assert want.count() > 0
    _same(small.select(*want.columns), want)


def test_second_refresh_with_nothing_new_changes_nothing(spark):
    data = os.path.join(DATA_ROOT, "sf0.001")
    posts, comments = read_submissions(spark, data), read_comments(spark, data)
    state = os.path.join(tempfile.mkdtemp(prefix="refresh-test-"), "state")
    first = refresh.incremental_monthly_refresh(spark, posts, comments, state).count()
    second = refresh.incremental_monthly_refresh(spark, posts, comments, state).count()
    assert first == second


def test_reports_lost_to_a_failure_are_made_up_for(spark, monkeypatch):
    data = os.path.join(DATA_ROOT, "sf0.001")
    posts, comments = read_submissions(spark, data), read_comments(spark, data)
    month = (F.col("yyyy") == 2023) & (F.col("mm") == 7)
    state = os.path.join(tempfile.mkdtemp(prefix="refresh-test-"), "state")
    write_reports = refresh.MonthlyRefresh.write_reports

    def fail(self):
        raise OSError("made-up failure")

    monkeypatch.setattr(refresh.MonthlyRefresh, "write_reports", fail)
    with pytest.raises(OSError):
        refresh.incremental_monthly_refresh(spark, posts.where(month), comments.where(month), state)
    assert not os.path.exists(os.path.join(state, "reports"))
    monkeypatch.setattr(refresh.MonthlyRefresh, "write_reports", write_reports)
    refresh.incremental_monthly_refresh(spark, posts.where(month), comments.where(month), state)
    hours = spark.read.option("header", True).csv(os.path.join(state, "reports", "viral_rate_by_hour"))
    good = clean_posts(ingest.read_good(spark, os.path.join(state, "ingested_submissions"), "submissions"))
    assert hours.agg(F.sum("total_posts")).first()[0] == good.count() > 0
