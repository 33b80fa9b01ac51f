"""Histories keyed by run and the lossless CSV form."""

from __future__ import annotations
from canopy.sources.landing import csv_append, csv_scan


def test_csv_keeps_texts_that_look_like_null(spark, scratch):
    # Made-up texts around the marker for NULL.
    values = ["\\N", "\\\\N", "\\", None, "", " x ", 'a "b", c\nd\\', "N", "\\n", "\\bn\r\n\n", "\r", '"', '\n"']
    df = spark.createDataFrame(list(enumerate(values)), "i int, text string")
    csv_append(df, scratch + "/csv")
    back = csv_scan(spark, scratch + "/csv", df.schema)
    assert {r.i: r.text for r in back.collect()} == dict(enumerate(values))


def test_large_csv_is_read_by_several_tasks(spark, scratch):
    """Every record is one line, even with line breaks in its texts, so a file can be split anywhere."""
    df = spark.range(20_000).selectExpr("id", "concat('first, \"line\"\n', id, '\r\n\\\\', repeat('x', 50)) AS text")
    csv_append(df.coalesce(1), scratch + "/csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        back = csv_scan(spark, scratch + "/csv", df.schema)
        assert back.rdd.getNumPartitions() > 8
        assert back.count() == 20_000 and back.exceptAll(df).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_backfill_writes_few_files(spark, data_dir, scratch):
    from canopy.plans.jobs import history_backfill
    from canopy.sources.tables import read_table
    landed = read_table(spark, str(data_dir / "sf0.01"), "landed_trees").repartition(8)
    history_backfill(landed, scratch + "/days")
    days = spark.read.parquet(scratch + "/days")
    assert len(days.inputFiles()) <= 2 * days.select("snapshot_day").distinct().count()
