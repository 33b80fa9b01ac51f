"""Line deduplication against brute force, over additions and removals.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import string
from collections import Counter, defaultdict

import numpy as np

from canopy.llm.cuckoo import CuckooFilter
from canopy.llm.line_dedup import LineIndex, without_repeated_lines
from canopy.llm.queries import document_repeated_lines

WHITE = " \t\n\r\x0b\x0c"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows, shown=None):
    """doc_id -> (lines, dropped lines, text left) of ``shown``, given all ``rows``."""
    holders = defaultdict(set)
    key = lambda line: line.strip(WHITE).translate(LOWER)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(i)
    out = {}
    for i, text in shown or rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) not in holders or min(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def documents(count, seed):
    rnd = random.Random(seed)
    phrases = ["Été comme hiver, le même", "short", "123456789", "ÀÀÀÀÀÀÀÀÀ", "ÀÀÀÀÀÀÀÀÀÀ", "", "  Shared LINE of many\t",
               "shared line of many", "\x0bshared line of many"] + [f"line number {k} of few" for k in range(60)]
    return [(i, "\n".join(rnd.choice(phrases) for _ in range(rnd.randrange(9)))) for i in range(count)]


def frame(spark, rows):
    """Documents with further columns whose names are used inside."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, line string, id long")


def result(docs, index):
    rows = without_repeated_lines(docs, index).collect()
    out = {r.doc_id: (r.n_lines, r.n_dropped, bytes(r.kept).decode()) for r in rows}
    assert len(out) == len(rows)
    return out


def test_additions_and_removals(spark, scratch):
    rows = documents(90, 1) + [(200, None), (201, ""), (202, "the only long one " * 9000)]
    parts = [rows[30:60], rows[:30] + rows[90:], rows[60:90]]
    index = LineIndex(spark, scratch, shard_lines=10)
    held = []
    for part in parts:
        index.add(frame(spark, part).repartition(3))
        held += part
        assert result(frame(spark, held), index) == expected(held)
    index = LineIndex(spark, scratch)  # opened again
    index.add(frame(spark, rows[:5]))  # once more
    index.remove(frame(spark, rows[:40]))
    assert result(frame(spark, rows[40:]), index) == expected(rows[40:])
    index.add(frame(spark, rows[3:9]))
    assert result(frame(spark, rows[3:9]), index) == expected(rows[3:9] + rows[40:], rows[3:9])
    # The filters hold each line once or twice, as it has one holder or several, and nothing else.
    filters, _, _ = index._filters()
    copies = sum(np.count_nonzero(CuckooFilter(r.stored).table) for r in filters.collect())
    lines = Counter()
    for _, text in rows[3:9] + rows[40:]:
        lines.update({x.strip(WHITE).translate(LOWER) for x in (text or "").split("\n")})
    assert copies == sum(min(n, 2) for x, n in lines.items() if len(x) >= 10)


def test_missing_and_repeated_ids(spark, scratch):
    rows = [(None, "one long line here\nmine alone, too"), (None, "one long line here\nother words here"),
            (4, "one long line here"), (4, "one long line here"), (5, "other words here\nx"), (-7, "mine alone, too")]
    docs = frame(spark, rows)
    index = LineIndex(spark, scratch)
    index.add(docs)
    got = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in without_repeated_lines(docs, index).collect())
    assert [g for g in got if g[0]] == [(-7, ""), (4, ""), (4, ""), (5, "x")]
    assert sum("one long line here" in text for _, text in got) == 1
    assert without_repeated_lines(docs.limit(0), index).count() == 0
    empty = LineIndex(spark, scratch + "/empty")
    empty.add(docs.limit(0))
    assert result(frame(spark, [(1, "a line of its own")]), empty) == {1: (1, 0, "a line of its own")}


def test_one_line_in_very_many_documents_has_few_rows(spark, scratch):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('the licence line of all\n', id) AS text").repartition(6)
    index = LineIndex(spark, scratch)
    index.add(docs)
    shared = index.repeated(docs)
    assert shared.count() <= 12 and shared.selectExpr("sum(size(holders))").first()[0] == 30_000
    assert without_repeated_lines(docs, index).where("n_dropped = 1").count() == 29_999


def test_filter_counts_adds_grows_and_forgets():
    rng = np.random.default_rng(3)
    prints = rng.integers(1, 1 << 32, 50_000, dtype=np.uint64).astype(np.uint32)
    kept = CuckooFilter()
    for part in np.array_split(prints, 7):
        kept.add(part)
    kept.add(prints[:20_000])
    kept = CuckooFilter(kept.stored())
    assert (kept.count(prints[:20_000]) >= 2).all() and (kept.count(prints[20_000:]) >= 1).all()
    assert np.count_nonzero(kept.table) == 70_000 and kept.table.nbytes < 12 * 70_000
    kept.remove(np.concatenate([prints, prints[:20_000]]))
    assert not kept.table.any()
    other = rng.integers(1, 1 << 32, 50_000, dtype=np.uint64).astype(np.uint32)
    kept.add(prints)
    assert (kept.count(other) > 0).mean() < 1e-3


def test_summary_of_a_table(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(folder + "/documents.parquet").collect()]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in document_repeated_lines(spark, folder).collect()}
    assert got == {i: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, (n, gone, text) in expected(rows).items()}
