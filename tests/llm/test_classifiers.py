"""Classifiers on held-out labels and on small made-up tables with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from canopy.llm import queries
from canopy.llm.language import LanguageModel, page_languages
from canopy.llm.quality import QualityModel, votes, weigh_votes
from canopy.llm.toxicity import ToxicityModel
from canopy.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, score string, quality string, bucket long"


def frame(spark, rows):
    """Documents with further columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, lang, "x", None, 1) for i, t, lang in rows], SCHEMA)


def ranked(rows, label):
    """Chance that a labelled row scores above an unlabelled one."""
    good, bad = ([r.value for r in rows if r[label] == k] for k in (1, 0))
    return sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))


def test_toxicity_on_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scores = queries.document_toxicity(spark, folder)
    rows = scores.where("held_out").join(read_table(spark, folder, "labels"), "doc_id") \
        .select(F.col("score").alias("value"), "toxic", "predicted").collect()
    assert ranked(rows, "toxic") > 0.92
    assert sum(r.predicted == r.toxic for r in rows) > 0.95 * len(rows)


def test_toxicity_of_odd_rows(spark):
    rows = [(i, f"plain words number {i} here", None) for i in range(40)]
    rows += [(100 + i, f"you grobble number {i} here", None) for i in range(20)]
    rows += [(200, None, None), (201, "", None), (202, "a grobble", None), (203, "plain " * 50_000, None)]
    labels = [(i, int(i >= 100)) for i in range(120)] + [(5, None), (None, 1), (200, 0)]
    docs = frame(spark, rows)
    model = ToxicityModel.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r.doc_id: r.score for r in model.score(docs).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert got[202] > 0.5 > max(got[200], got[201], got[203]) and got[200] == got[201]
    none = ToxicityModel.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert none.score(frame(spark, [])).count() == 0


def test_quality_on_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    rows = queries.document_quality(spark, folder).withColumnRenamed("quality", "value") \
        .join(read_table(spark, folder, "labels"), "doc_id").select("value", "keep", "quality").collect()
    assert ranked(rows, "quality") > 0.98
    good = [r.keep for r in rows if r.quality == 1]
    assert sum(good) >= 0.995 * len(good)


def test_votes_are_weighed_by_agreement():
    assert votes(b"") == votes(b" \n") == "-------"
    assert "b" not in votes(b"A short text.")
    good = weigh_votes({"ggg": 900, "bbg": 80, "gbb": 60, "ggb": 1, "---": 3})
    assert good["ggg"] > 0.9 and good["bbg"] < 0.1 and good["gbb"] < 0.1
    assert weigh_votes({}) == {}


def test_quality_of_odd_rows(spark):
    rnd = random.Random(2)
    say = lambda n: " ".join(rnd.choice("abcdefgh") * rnd.randrange(2, 5) for _ in range(n)) + "."
    rows = [(i, " ".join(say(9) for _ in range(9)), None) for i in range(60)]
    rows += [(100 + i, "### $$$ " + " ".join(f"{w}###" for w in say(50).split()), None) for i in range(12)]
    rows += [(200, None, None), (201, "", None), (202, " \n", None), (203, "word " * 60_000, None)]
    docs = frame(spark, rows)
    got = {r.doc_id: r for r in QualityModel.train(docs).score(docs).collect()}
    assert all(got[i].keep for i in range(60)) and not any(got[100 + i].keep for i in range(12))
    assert got[200].quality == got[201].quality == got[202].quality == 0 and len(got) == len(rows)
    assert QualityModel.train(frame(spark, [])).score(frame(spark, [])).count() == 0


def test_page_languages(spark):
    say = {"en": "the thing that was there with them ", "fr": "une chose qui est dans les eaux ",
           "de": "ein ding das nicht für uns ist "}
    model = LanguageModel.train(frame(spark, [(i, t * 5, lang) for i, (lang, t) in enumerate(say.items())]
                                      + [(9, "x", None), (10, None, "en")]))
    page = lambda lang, text: f'<html lang="{lang}"><script>the the the</script><p>{text}</p>'
    rows = [(f"https://a{i % 3}.{lang}site.{lang}/x", page(lang, say[lang] * 3)) for lang in say for i in range(20)]
    odd = [("https://a1.frsite.fr/empty", "<html><p></p>"), ("https://other.example/", page("de", "")), (None, None), ("", ""),
           ("https://a1.frsite.fr/quote", page("fr", say["en"] * 9)), ("not an address", "<p>" + say["de"] * 20_000)]
    pages = spark.createDataFrame([(i, u, h, 1, "x") for i, (u, h) in enumerate(rows + odd)],
                                  "page_id long, url string, html string, n long, text string")
    got = [r for r in page_languages(pages, model).orderBy("page_id").collect()]
    assert len(got) == len(rows) + len(odd)
    assert [r.lang for r in got[:60]] == [lang for lang in say for _ in range(20)]
    empty, declared, missing, blank, quoting, long = got[60:]
    assert (empty.lang, declared.lang, quoting.lang, long.lang) == ("fr", "de", "en", "de")
    assert missing.host is None and missing.declared is None and missing.lang == blank.lang
    assert all(0 < r.probability <= 1 for r in got)
    assert page_languages(pages.limit(0), model).count() == 0
    with pytest.raises(ValueError):
        LanguageModel.train(frame(spark, []))
