"""Upserts, repeated ingestion, reports and UTC time keep their results when settings or data change."""

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from viralytics import session
from viralytics.functions.columns import dayofweek_utc, hour_utc, month_utc
from viralytics.operators import snapshots
from viralytics.operators.sampling import first_rows
from viralytics.session import scratch_path
from viralytics.sources import ingest
from viralytics.sources.schemas import SUBMISSIONS
from viralytics.sources.sinks import published
from viralytics.sources.tables import read_month, read_submissions


def posts(spark, *rows):
    base = dict.fromkeys(SUBMISSIONS.fieldNames())
    return spark.createDataFrame([tuple({**base, **row}.values()) for row in rows], SUBMISSIONS)


def post(i, seen, score=1, month=6, **more):
    return {"id": f"p{i}", "author": "a", "community": "c", "title": "t", "score": score, "num_comments": 0,
            "created_utc": 1685600000, "retrieved_on": seen, "yyyy": 2023, "mm": month, **more}


@pytest.fixture
def setting(spark):
    changed = {}

    def change(name, value):
        changed.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield change
    for name, value in changed.items():
        spark.conf.set(name, value)


def test_upserts_under_other_partition_settings_lose_and_repeat_nothing(spark, setting):
    table = scratch_path(spark, "test-upsert")
    first = snapshots.upsert_latest(spark, table, posts(spark, *[post(i, 1685700000) for i in range(200)]), "submissions")
    setting("spark.sql.shuffle.partitions", "12")
    newer = posts(spark, *[post(i, 1685800000, score=9) for i in range(5)], post(7, 1685600001, score=5))
    second = snapshots.upsert_latest(spark, table, newer, "submissions")
    rows = {r["id"]: r["score"] for r in second.collect()}
    assert second.count() == len(rows) == 200
    assert sorted(i for i, score in rows.items() if score == 9) == [f"p{i}" for i in range(5)]
    assert rows["p7"] == 1
    assert first.count() == 200


def test_replayed_batch_replaces_itself(spark):
    table = scratch_path(spark, "test-batches")
    for batch, value in ((0, 1), (1, 5), (1, 5)):
        snapshots.upsert_by_key(table, spark.createDataFrame([("k", value)], "key string, value int"), batch)
    assert snapshots.current_by_key(spark, table, ["key"]).collect() == [Row(key="k", value=5)]


def test_many_upserts_are_merged_and_lose_nothing(spark):
    table = scratch_path(spark, "test-merge")
    for seen in range(20):
        current = snapshots.upsert_latest(
            spark, table, posts(spark, post(1, 1685700000 + seen, score=seen), post(seen, 1685600001)), "submissions"
        )
    assert len(current.inputFiles()) <= (snapshots.MOST_DELTAS + 1) * spark.sparkContext.defaultParallelism
    assert len({os.path.dirname(name) for name in current.inputFiles()}) <= snapshots.MOST_DELTAS
    assert {r["id"]: r["score"] for r in current.collect()} == {f"p{i}": 1 for i in range(20)} | {"p1": 19}


def test_batch_replayed_after_a_merge_changes_nothing(spark):
    table = scratch_path(spark, "test-replay")
    for batch in [*range(snapshots.MOST_DELTAS + 1), snapshots.MOST_DELTAS]:
        rows = spark.createDataFrame([("k", batch), (f"k{batch}", batch)], "key string, value int")
        snapshots.upsert_by_key(table, rows, batch, ["key"])
    found = dict(map(tuple, snapshots.current_by_key(spark, table, ["key"]).collect()))
    assert found == {"k": snapshots.MOST_DELTAS} | {f"k{i}": i for i in range(snapshots.MOST_DELTAS + 1)}


def test_ingesting_a_month_again_replaces_good_and_bad_rows(spark):
    table = scratch_path(spark, "test-ingest")
    bad = post(3, 1685700000, score=None, created_utc=None)
    ingest.ingest_rows(spark, posts(spark, post(1, 1685700000), {**post(2, 1685700000), "id": None}), table, "submissions")
    ingest.ingest_rows(spark, posts(spark, post(9, 1685700000, month=7)), table, "submissions")
    counts = ingest.ingest_rows(spark, posts(spark, post(1, 1685700000), post(2, 1685700000)), table, "submissions").first()
    assert tuple(counts) == (2, 0)
    assert ingest.read_quarantine(spark, table, "submissions").count() == 0
    assert ingest.read_good(spark, table, "submissions").count() == 3
    ingest.ingest_rows(spark, posts(spark, {**bad, "id": None}), table, "submissions")
    assert [r["id"] for r in ingest.read_good(spark, table, "submissions").collect()] == ["p9"]
    assert ingest.read_quarantine(spark, table, "submissions").count() == 1


def test_report_is_replaced_and_names_survive(spark):
    path = scratch_path(spark, "test-report")
    names = [" padded ", "", "two\nlines", None]
    first = published(spark.createDataFrame([(n,) for n in names], "name string"), path)
    published(spark.createDataFrame([("later",)], "name string"), path)
    assert [r["name"] for r in first.collect()] == names
    assert [r["name"] for r in spark.read.option("header", True).csv(path).collect()] == ["later"]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_time_parts_are_utc_in_every_session(spark, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    parts = spark.range(1).select(F.lit(0).alias("created_utc")).select(hour_utc(), dayofweek_utc(), month_utc().cast("string"))
    assert tuple(parts.first()) == (0, 5, "1970-01-01")


def test_first_rows_cuts_exactly_with_coarse_ranges(spark, setting):
    setting("spark.sql.execution.rangeExchange.sampleSizePerPartition", "1")
    rows = spark.range(3000).select(F.format_string("%05d", F.pmod(F.col("id") * 7919, F.lit(3000))).alias("id"))
    rows = rows.withColumns({"retrieved_on": F.lit(1), "created_utc": F.lit(1)})
    found = first_rows(rows, 1234)
    assert sorted(r["id"] for r in found.select("id").collect()) == [f"{i:05d}" for i in range(1234)]


def test_partitioned_table_is_found_under_a_uri(spark, tmp_path):
    folder = os.path.join(tmp_path, "submissions")
    posts(spark, post(1, 1685700000), post(2, 1685700000, month=7)).write.partitionBy("yyyy", "mm").parquet(folder)
    table = read_submissions(spark, f"file://{tmp_path}")
    assert [r["id"] for r in read_month(table, 2023, 7).collect()] == ["p2"]


def test_reading_ingested_months_shuffles_no_rows(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = scratch_path(spark, "test-ingest-read")
    ingest.ingest_rows(spark, posts(spark, post(1, 1685700000)), table, "submissions")
    ingest.read_good(spark, table, "submissions").explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_upserts_of_many_rows_are_shuffled_into_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    rows = spark.range(2000).selectExpr(
        "cast(id as string) as id", "1L as retrieved_on", "id as score", "2024 as yyyy", "1 as mm", "'made up' as body"
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        snapshots.upsert_latest(spark, str(tmp_path), rows, "comments", delta="first")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    stored = spark.read.parquet(f"{tmp_path}/generation=000000/delta=first")
    largest = stored.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert stored.count() == 2000 and largest < 100
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
