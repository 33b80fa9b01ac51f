"""Mixing and repeated passages against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from canopy.llm.chunk_dedup import chunk_ends, repeated_chunks
from canopy.llm.mixing import fill_targets, mix_plan, mixed_texts, split_quotas, words_by_shard, words_taken
from canopy.llm.spans import merged, texts_by_id, without_spans
from canopy.llm.suffix_dedup import anchors, front_coded, merge_runs, repeated_anchors, repeated_spans, repeated_substrings

SCHEMA = "doc_id long, text string, source string, start long, bucket long, spans string"


def frame(spark, rows):
    """Documents with further columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, s, None, 1, "x") for i, t, s in rows], SCHEMA)


def weigh(sources):
    return [(5, 2, 1)[i % 3] for i in range(len(sources))]


def test_fill_targets():
    assert fill_targets([10, 10, 0], [1, 1, 1], 20, 2) == [10, 10, 0]
    assert fill_targets([10, 100, 100], [8, 1, 1], 100, 2) == [20, 40, 40]
    assert fill_targets([], [], 0, 2) == []


def test_split_quotas_deals_everything():
    quotas = np.array([1000, 7, 0, 313])
    dealt = split_quotas(quotas, 7, 1)
    assert (dealt.sum(axis=0) == quotas).all() and dealt.min() >= 0
    assert np.ptp(dealt.sum(axis=1)) <= 1


def test_mix(spark):
    rnd = random.Random(4)
    rows = [(i, " ".join(f"w{i}.{k}" for k in range(rnd.choice([0, 1, 50, 400, 3000]))),
             rnd.choice(["a", "a", "a", "b", "é", None])) for i in range(300)]
    rows += [(1000, None, "b"), (1001, "x", "tiny"), (1002, "", "void")]
    docs = frame(spark, rows)
    plan = mix_plan(docs, weigh, shards=5)
    got = {r.doc_id: r for r in plan.withColumn("taken", words_taken()).collect()}
    again = {r.doc_id: r for r in mix_plan(docs.repartition(7), weigh, shards=5)
             .withColumn("taken", words_taken()).collect()}
    assert got == again and len(got) == len(rows)
    sources = sorted({s for _, _, s in rows if s}) + [None]
    size = {s: sum(len((t or "").split()) for _, t, u in rows if u == s) for s in sources}
    targets = dict(zip(sources, fill_targets(list(size.values()), weigh(sources),
                                             1.5 * sum(size.values()), 2)))
    for s in sources:
        mine = [r for r in got.values() if r.source == s]
        taken = sum(r.taken for r in mine)
        assert all(r.source_size == size[s] and r.target == pytest.approx(targets[s]) for r in mine)
        assert abs(taken - targets[s]) <= 0.01 * size[s] + 2
    assert all(r.size == len((t or "").split()) and r.taken <= 2 * r.size
               for i, t, _ in rows for r in [got[i]])
    mix = mixed_texts(docs, plan).collect()
    assert sum(len(r.text.split()) for r in mix) == sum(r.taken for r in got.values())
    words = {i: (t or "").split() for i, t, _ in rows}
    assert all(r.text.split() == words[r.doc_id][r.first:r.first + len(r.text.split())] for r in mix)
    per_shard = [sum(len(r.text.split()) for r in mix if r.shard == k) for k in range(5)]
    assert min(per_shard) > 0.7 * max(per_shard)


def test_mixed_texts_are_in_order_whatever_the_ids(spark):
    rows = [(i, " ".join(f"w{i}.{k}" for k in range(40)), "a") for i in range(30)]
    rows += [(None, "no id one", "a"), (None, "no id two", None), (3, "another three", "a"), rows[5], rows[5]]
    docs = frame(spark, rows)
    plan = mix_plan(docs, weigh, shards=4)
    mix = mixed_texts(docs, plan)
    parts = mix.withColumn("part", F.spark_partition_id()).collect()
    assert len({(r.shard, r.part) for r in parts}) == len({r.shard for r in parts}) == 4
    for shard in range(4):
        places = [(r.place, -1 if r.doc_id is None else r.doc_id, r["first"]) for r in parts if r.shard == shard]
        assert places == sorted(places)
    assert sum(len(r.text.split()) for r in parts) == plan.agg(F.sum(words_taken())).first()[0]
    assert any(r.doc_id is None for r in parts)


def test_large_shards_are_cut(spark):
    rows = [(i, " ".join(f"w{i}.{k}" for k in range(200)), "ab"[i % 2]) for i in range(200)]
    plan = mix_plan(frame(spark, rows), weigh, shards=4, shard_words=1500)
    parts = plan.select(F.inline("pieces")).groupBy("shard").agg(F.sum("words").alias("n")).collect()
    words = sum(r.n for r in parts)
    assert abs(words - 60_000) < 600 and len(parts) == 44 and max(r.n for r in parts) < 1.3 * words / 44
    taken = plan.select(F.inline(words_by_shard())).groupBy("shard").agg(F.sum("words").alias("n")).collect()
    assert {(r.shard, r.n) for r in taken} == {(r.shard, r.n) for r in parts}


def test_very_many_sources(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "repeat('w ', 1000) AS text", "concat('s', id) AS source")
    assert mix_plan(docs, weigh, shards=3).where(F.size("pieces") > 0).count() > 15_000


def test_mix_of_nothing(spark):
    assert mix_plan(frame(spark, []), weigh).count() == 0


def test_loser_tree_merges_front_coded_runs():
    rnd = random.Random(6)
    for count in (0, 1, 2, 3, 7):
        runs = [sorted("".join(rnd.choice("ab") for _ in range(rnd.randrange(12))).encode()
                       for _ in range(rnd.randrange(40))) for _ in range(count)]
        coded = [iter([(n, rest, (k,)) for n, rest in front_coded(run)]) for k, run in enumerate(runs)]
        got = list(merge_runs(coded))
        assert [s for _, s, _ in got] == sorted(s for run in runs for s in run)
        for (_, a, _), (n, b, _) in zip(got, got[1:]):
            assert a[:n] == b[:n] and (a[n:n + 1] != b[n:n + 1] or len(a) == len(b) == n)


def passages():
    rnd = random.Random(9)
    say = lambda n: "".join(rnd.choice(["the ", "é", "on", "x ", "\n", "ing "]) for _ in range(n))
    shared, other = say(100), say(60)
    rows = [(i, say(rnd.randrange(30)) + rnd.choice([shared, shared[40:], other, ""]) + say(40), "s")
            for i in range(40)]
    rows += [(50, None, "s"), (51, "", "s"), (52, "a" * 350, "s"), (53, "ab" * 300, None), (54, "a" * 99, "s"),
             (55, "a" * 100, "s"), (60, shared, "s"), (61, shared, "s"), (7000, rows[3][1], "s")]
    rnd.shuffle(rows)
    return rows


def test_repeated_substrings(spark):
    rows = passages()
    want, seen = {}, set()
    for i, t, _ in sorted(rows, key=lambda r: r[0]):
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(data[p:p + 100])
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), int(gone.sum()), runs, kept)
    for partitions in (1, 6):
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
               repeated_substrings(frame(spark, rows).repartition(partitions)).collect()}
        assert got == want
        for crowd in (1, 8):  # all or some anchors are too common to be merged
            docs = texts_by_id(frame(spark, rows).repartition(partitions))
            got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
                   without_spans(docs, repeated_spans(docs, 100, crowd)).collect()}
            assert got == want


@pytest.mark.parametrize("remove", [repeated_substrings, repeated_chunks])
def test_missing_and_repeated_ids(spark, remove):
    """What repeats in one text is never cut out of another with the same doc_id, or with none."""
    rnd = random.Random(12)
    say = lambda n: "".join(rnd.choice("etaoin shrdlu") for _ in range(n))
    passage, clean = say(400), [say(500) for _ in range(6)]
    rows = [(1, passage, "s"), (None, clean[0], "s"), (None, passage + clean[1], "s"), (None, "short", "s"),
            (7, clean[2] + passage, "s"), (7, clean[3], "s"), (7, clean[4], "s"), (7, "x", "s"), (8, passage, "s"),
            (8, passage, "s"), (9, clean[5], "s"), (9, clean[5], "s")]
    found = remove(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    for (i, text, _), want in zip(sorted(rows, key=str), sorted(found, key=lambda r: str((r.doc_id,)))):
        assert i == want.doc_id
    kept = sorted(bytes(r.kept).decode() for r in found)
    whole = sum(passage in text for text in kept)
    assert whole == 1  # of all copies one stays whole
    assert all(any(text in k for k in kept) for text in [*clean, "short", "x"])
    assert {r.n_removed for r in found if r.n_bytes in (1, 5)} == {0}


def test_short_repeats_are_reported(spark):
    rnd = random.Random(2)
    say = lambda n: "".join(rnd.choice("etaoin shrdlu") for _ in range(n))
    phrases = [say(60) for _ in range(100)]
    rows = [(i, say(200) + phrase + say(200), "s") for i, phrase in enumerate(phrases * 2)]
    found = repeated_chunks(frame(spark, rows)).collect()
    assert {r.n_removed for r in found} == {0} and {r.n_found for r in found if r.doc_id < 100} == {0}
    assert sum(r.n_found > 0 for r in found) > 20


def test_no_task_merges_an_anchor_of_many_documents(spark):
    rnd = random.Random(3)
    say = lambda n: "".join(rnd.choice("etaoin shrdlu") for _ in range(n))
    passage, pair = say(300), say(300)
    rows = [(i, say(150) + passage + say(150) + (pair if i < 2 else ""), "s") for i in range(60)]
    few, many = repeated_anchors(texts_by_id(frame(spark, rows).repartition(5)), 100, 20)
    few, many = ({x for r in part.collect() for x in r.anchors} for part in (few, many))
    inside = lambda text: set(anchors(text.encode(), 100)[0].tolist())
    assert inside(passage) <= many and inside(pair) <= few and not few & many


def test_repeated_chunks(spark):
    rows = passages()
    want, seen = {}, set()
    for i, t, _ in sorted(rows, key=lambda r: r[0]):
        data, spans, last = (t or "").encode(), [], 0
        for end in chunk_ends(data, 12):
            if data[last:end] in seen:
                spans.append((last, end))
            seen.add(data[last:end])
            last = end
        gone = [s for s in merged(spans) if s[1] - s[0] >= 64 or s == (0, len(data))]
        kept = b"".join(data[a:b] for a, b in zip([0] + [e for _, e in gone], [s for s, _ in gone] + [len(data)]))
        kept.decode()  # no character is split
        want[i] = (len(data), len(data) - len(kept), len(gone), kept)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
           repeated_chunks(frame(spark, rows)).collect()}
    assert got == want
    assert got[61][3] == b"" and got[7000][3] == b""


def test_short_copies_go_and_short_phrases_stay(spark):
    rows = [(1, "Nothing to see.", "s"), (2, "Nothing to see.", "s"), (3, "", "s"), (4, "", "s"),
            (5, "He said: Nothing to see. Then he went on to other things entirely.", "s")]
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in repeated_chunks(frame(spark, rows)).collect()}
    assert got == {1: (0, 0), 2: (15, 1), 3: (0, 0), 4: (0, 0), 5: (0, 0)}


def test_passages_of_230_bytes_are_found(spark):
    rnd = random.Random(8)
    say = lambda n: "".join(rnd.choice("etaoin shrdlu") for _ in range(n))
    rows = []
    for i in range(0, 600, 2):
        passage = say(230)
        rows += [(i, say(500) + passage + say(500), "s"), (i + 1, say(300) + passage + say(90), "s")]
    found = repeated_chunks(frame(spark, rows)).where("n_removed >= 64").count()
    assert found >= 298


def test_an_insertion_moves_few_chunks_and_passages_are_found():
    rnd = random.Random(5)
    say = lambda n: "".join(rnd.choice("etaoin shrdlu") for _ in range(n)).encode()

    def cut(text):
        ends = chunk_ends(text, 24)
        return {text[a:b] for a, b in zip([0, *ends], ends)}

    text = say(20_000)
    assert len(cut(text) - cut(b"new " + text[:9000] + b"more" + text[9000:])) < 8
    found = 0
    for _ in range(200):
        passage = say(280)
        shared = cut(say(500) + passage + say(500)) & cut(say(300) + passage + say(90))
        found += sum(map(len, shared)) >= 64
    assert found >= 195


def test_passages_of_nothing(spark):
    empty = frame(spark, [])
    assert repeated_chunks(empty).count() == repeated_substrings(empty).count() == 0
