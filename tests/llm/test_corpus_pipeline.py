"""The corpus pipeline keeps clean documents and drops each kind of unwanted one."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from canopy.llm.work import saved
from canopy.sources.tables import read_table


def test_stages_take_effect(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    docs = read_table(spark, folder, "documents")
    labels, columns = read_table(spark, folder, "labels"), docs.columns
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        after = saved(stage(spark, docs, folder), name)
        kept.append(after.count())
        if name == "quality":
            good = labels.where("quality = 1")
            assert after.join(good, "doc_id").count() >= 0.99 * docs.join(good, "doc_id").count()
        if name == "exact_dedup":
            assert after.select("text").distinct().count() == kept[-1] == docs.select(F.lower("text")).distinct().count()
        if name != "mixing":
            assert after.columns == columns
            docs = after
    assert kept[0] > kept[1] > kept[2] > kept[3] > kept[4] > 0.5 * kept[0]
    words = F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))
    given, mixed = docs.agg(words).first()[0], after.agg(words).first()[0]
    assert abs(mixed - 1.5 * given) < 0.02 * given
    assert after.join(docs, "doc_id", "left_anti").count() == 0
    whole = docs.select("doc_id", F.col("text").alias("whole"))
    assert after.join(whole, "doc_id").where(~F.contains("whole", "text")).count() == 0


def test_nulls_and_repeats_pass_through(spark, scratch):
    rows = [(1, None, None), (2, "", "a"), (3, "A short made-up text.", None), (4, "a short made-up text.", "a")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    mix = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in mix} == {4}
    words = [r.text.strip() for r in mix]
    assert len(words) == 6 and set(words) == {"a", "short", "made-up", "text."}


def test_missing_ids_and_repeated_rows(spark, data_dir):
    """Documents without doc_id are dropped and kept as they are with one."""
    folder = str(data_dir / "sf0.01")
    stages = dict(corpus_pipeline.STAGES)
    # Made-up texts.
    long = " ".join(f"word{i}" for i in range(80))
    rows = [(None, "One text."), (None, "one text."), (None, "Two texts."), (7, "two texts."),
            (8, "Three."), (8, "Three."), (None, "Four."), (None, "Four."), (None, long), (9, long + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = stages["exact_dedup"](spark, docs, folder)
    assert sorted((r.doc_id or 0, r.text.lower()) for r in once.collect()) == [
        (0, "four."), (0, "one text."), (0, long), (7, "two texts."), (8, "three."), (9, long + " more")]
    item = read_table(spark, folder, "benchmark").orderBy(F.length("text").desc()).first().text
    docs = spark.createDataFrame([(None, item), (None, "Nothing of it.")], "doc_id long, text string")
    assert [r.text for r in stages["decontamination"](spark, docs, folder).collect()] == ["Nothing of it."]
