"""Input spreading: only on request, and no row changes."""

from viralytics.session import spread


def test_rows_stay_where_they_are_without_the_setting(spark):
    df = spark.range(0, 1000, numPartitions=1)
    assert spread(df, "id") is df


def test_rows_are_dealt_over_the_wanted_partitions(spark):
    spark.conf.set("viralytics.input.partitions", "5")
    try:
        out = spread(spark.range(0, 1000, numPartitions=1), "id")
        assert out.rdd.getNumPartitions() == 5
        assert sorted(r["id"] for r in out.collect()) == list(range(1000))
    finally:
        spark.conf.unset("viralytics.input.partitions")
