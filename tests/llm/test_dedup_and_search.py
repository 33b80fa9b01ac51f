"""Exact and near duplicates, benchmark search and token counts against brute force.

All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
import sentencepiece
import xxhash

from canopy.llm.decontaminate import benchmark_passages
from canopy.llm.exact_dedup import DigestIndex, exact_duplicates
from canopy.llm.simhash import close_links, near_duplicates, simhash
from canopy.llm import work
from canopy.llm.token_counts import token_counts
from canopy.operators.components import connected_components

SCHEMA = "doc_id long, text string, source string, count long, key string, part long"


def frame(spark, rows):
    """Documents with further columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, None, 1, "x", None) for i, t in rows], SCHEMA)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(spark, scratch):
    rows = [(1, "Same"), (2, "sAME"), (5, "Été A"), (6, "été a"), (7, "Été a"),
            (8, None), (9, ""), (3, "x" * 200_000), (3, "x" * 200_000)]
    index = DigestIndex(spark, scratch + "/index")
    got = sorted(tuple(r) for r in exact_duplicates(frame(spark, rows), index).collect())
    want = []
    for i, t in rows:
        same = [j for j, u in rows if lower(u) == lower(t)]
        digest = hashlib.sha256(lower(t).encode()).digest()
        want.append((i, bytearray(digest), max(same), len(same), i == max(same)))
    assert got == sorted(want)
    # A later batch: known texts keep their first representative, new ones are appended.
    later = exact_duplicates(frame(spark, [(20, "same"), (21, "new")]), index).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in later} == {20: (2, False), 21: (21, True)}
    assert index.entries().count() == 6
    assert DigestIndex(spark, scratch + "/index").entries().count() == 6


def test_exact_duplicates_of_nothing(spark, scratch):
    assert exact_duplicates(frame(spark, []), DigestIndex(spark, scratch + "/i")).count() == 0


def plain_simhash(text, n):
    words = re.findall("[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark):
    rnd = random.Random(3)
    base = [rnd.choice("abcdefghij") * 3 + str(rnd.randrange(99)) for _ in range(400)]
    rows = [(0, None), (1, " \t"), (2, "One two"), (3, "a b c É"), (4, "a b\x1cc d\ne f"), (5, "a " * 1000)]
    for i in range(60):
        words = list(base)
        words[rnd.randrange(400)] = "changed"
        rows.append((100 + i, " ".join(words)))
    prints = {i: plain_simhash(t, 4) for i, t in rows}
    assert all(simhash((t or "").encode(), 4) & (1 << 64) - 1 == prints[i] for i, t in rows)
    got = {r.doc_id: r for r in near_duplicates(frame(spark, rows)).collect()}
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in got.items()} == prints
    group = {i: {i} for i in prints}
    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[i]:
                    group[k] = group[i]
    assert {i: r.component_id for i, r in got.items()} == {i: min(g) for i, g in group.items()}


def test_links_of_crowded_keys_match_all_pairs(spark):
    rnd = random.Random(8)
    centres = [rnd.getrandbits(64) for _ in range(3)]
    prints = {c ^ sum(1 << rnd.randrange(24) for _ in range(rnd.randrange(4))) for c in centres
              for _ in range(150)} | {rnd.getrandbits(64) for _ in range(100)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    pairs = [(a, b) for a in signed for b in signed
             if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    want = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    for part_rows in (10_000, 20):
        got = connected_components(close_links(df, 4, part_rows)).collect()
        assert sorted(got) == sorted(want)


@pytest.mark.parametrize("part_bytes", [1 << 24, 60])
def test_benchmark_passages(spark, part_bytes):
    rnd = random.Random(1)
    vocabulary = ["a", "b", "é", "B", "c1"]
    say = lambda n: " ".join(rnd.choice(vocabulary) + rnd.choice(["", ",", "!"]) for _ in range(n))
    items = [(1, say(12)), (2, say(10)), (3, "c1 b c1 a"), (30, "Zz"), (4, None), (5, "..."), (2, say(11)),
             (None, "only b here")]
    rows = [(i, say(rnd.randrange(60))) for i in range(60)]
    rows += [(100 + i, f"{say(5)} {t} {say(3)}") for i, (_, t) in enumerate(items)]
    rows += [(200, None), (201, ""), (202, "zz-zz")]
    words = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    got = {r.doc_id: r for r in benchmark_passages(
        frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"), 10,
        part_bytes).collect()}
    assert len(got) == len(rows)
    for i, t in rows:
        doc, hit, found = words(t), set(), set()
        for item, text in items:
            w = words(text)
            n = min(10, len(w))
            for a in range(len(w) - n + 1 if w else 0):
                for b in range(len(doc) - n + 1):
                    if doc[b:b + n] == w[a:a + n]:
                        hit |= set(range(b, b + n))
                        found |= {str(item)} if item is not None else set()
        r = got[i]
        assert r.n_words == len(doc) and r["items"] == sorted(found)
        assert {p for s in r.spans for p in range(s.start, s.end)} == hit


@pytest.mark.parametrize("frequent", [0, 0.02, 2], ids=["all words sent", "some", "none"])
def test_token_counts_match_whole_text_encoding(spark, frequent):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rnd = random.Random(2)
    pieces = ["the", " ", "  ", "\n", "▁", "été", "<s>", "</s>", "<unk>", "\U0001f600", "12345", "a", ".", "\t", "​", "x́"]
    texts = [None, "", " ", "  ", "a ", " a", "▁", "word " * 30_000, "長い文章" * 500, "長い文章" * 501]
    texts += ["".join(rnd.choice(pieces) for _ in range(rnd.randrange(30))) for _ in range(400)]
    got = {r.doc_id: r for r in token_counts(frame(spark, list(enumerate(texts))), path, frequent,
                                             held_bytes=100).collect()}
    assert {i: got[i].n_tokens for i in got} == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}
    assert all(got[i].n_bytes == len((t or "").encode()) for i, t in enumerate(texts))


def test_token_counts_of_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    n = len(sentencepiece.SentencePieceProcessor(model_file=path).encode("rare words"))
    rows = [(None, "rare words"), (None, None), (1, "rare words"), (1, "rare words"), (1, "")]
    got = token_counts(frame(spark, rows), path, frequent=2).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 0), (0, n), (1, 0), (1, n), (1, n)]
    assert token_counts(frame(spark, []), path).collect() == []


def test_token_counts_save_rare_words_in_little_disk(spark, monkeypatch, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    monkeypatch.setattr(work, "work_folder", lambda _, name: str(tmp_path / name))
    rnd = random.Random(3)  # made-up words of random letters, each used once
    texts = [" ".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(500)) for _ in range(100)]
    token_counts(frame(spark, list(enumerate(texts))), path, frequent=2)
    on_disk = sum(p.stat().st_size for p in tmp_path.rglob("*.parquet") if p.is_file())
    assert on_disk < 1.7 * sum(map(len, texts)), on_disk / sum(map(len, texts))
