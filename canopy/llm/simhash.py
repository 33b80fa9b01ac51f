"""Near-duplicates by SimHash: fingerprints that differ in few bits are linked.

Fingerprints are cut into blocks.  With ``max_bits + 2`` blocks, two
fingerprints at most ``max_bits`` apart agree in at least two whole blocks, so
every pair of blocks is a join key and no link is missed.  Only distinct
fingerprints are joined, and a key that many of them share yields a spanning
forest of its links, never all of its pairs.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.work import saved, whole_text
from canopy.operators.components import connected_components

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_LANES = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set.

    One bit of every byte is summed at a time, in the eight byte lanes of a
    word; 255 hashes fill a lane at most."""
    counts = np.zeros(64, dtype=np.int64)
    cuts = np.arange(0, len(hashes), 255)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts)
        counts[bit::8] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    return counts


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint of a UTF-8 text: a bit is set if it is set in over half of the
    XXH64 hashes (seed 42) of its word shingles; a text without words gives 0."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in
                          zip(starts, ends[min(shingle, len(words)) - 1:])), dtype=np.uint64)
    bits = 2 * _bit_counts(hashes) > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit number) of each whole text."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py(), shingle) for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "fingerprint": pa.array(prints, pa.int64())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        whole_text().cast("binary").alias("text"))
    return texts.mapInArrow(score, "doc_id long, fingerprint long")


def _block_masks(blocks: int) -> list[int]:
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is within ``max_bits``, each print reached once.

    A print leaves the rest as soon as it is reached, so a dense group costs
    about one pass over it."""
    rest = prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            near = np.bitwise_count(rest ^ x) <= max_bits
            if near.any():
                found = rest[near]
                yield from ((int(x), int(y)) for y in found)
                reached.extend(found)
                rest = rest[~near]


def _link(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links inside each run of rows with equal (blocks, value, part).

    Rows arrive sorted by these.  Neighbours are compared at distance 1, 2, ...
    while runs are short; a longer run goes through ``_forest``."""
    short = 8
    held = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            rows = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64)
                             for c in ("blocks", "value", "part", "fingerprint")])
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            new = np.any(rows[:3, 1:] != rows[:3, :-1], axis=0)
            last = int(np.flatnonzero(new)[-1]) + 1 if new.any() else 0
            rows, held = rows[:, :last], rows[:, last:]  # the last run may go on
        else:
            rows = held
        if rows is None or not rows.shape[1]:
            continue
        starts = np.flatnonzero(np.r_[True, np.any(rows[:3, 1:] != rows[:3, :-1], axis=0)])
        sizes = np.diff(np.r_[starts, rows.shape[1]])
        run = np.repeat(np.arange(len(starts)), sizes)
        prints = rows[3].view(np.uint64)  # bits of negative numbers count as they are stored
        a, b = [], []
        small = (sizes <= short)[run]
        for step in range(1, min(short, int(sizes.max()))):
            ok = small[step:] & (run[step:] == run[:-step])
            ok &= np.bitwise_count(prints[step:] ^ prints[:-step]) <= max_bits
            a.append(prints[:-step][ok])
            b.append(prints[step:][ok])
        for k in np.flatnonzero(sizes > short):
            links = list(_forest(prints[starts[k]:starts[k] + sizes[k]], max_bits))
            if links:
                pairs = np.array(links, dtype=np.uint64)
                a.append(pairs[:, 0])
                b.append(pairs[:, 1])
        if a:
            yield pa.record_batch({"a": np.concatenate(a).view(np.int64),
                                   "b": np.concatenate(b).view(np.int64)})


def close_links(prints: DataFrame, max_bits: int, part_rows: int = 10_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has unique fingerprints.  A key that more than ``part_rows`` of
    them share is dealt out in parts, and each pair of parts is compared in a
    task of its own, so no task holds more than two parts of a key.
    """
    masks = _block_masks(max_bits + 2)
    keys = [_signed(x | y) for x, y in itertools.combinations(masks, 2)]
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
        for i, m in enumerate(keys)])).alias("k")).select("k.blocks", "k.value", "fingerprint")
    large = (keyed.groupBy("blocks", "value").count().where(F.col("count") > part_rows)
             .select("blocks", "value", F.ceil(F.col("count") / part_rows).alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = (keyed.join(large, ["blocks", "value"], "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
             .withColumn("own", own).withColumn("other", other)
             .select("blocks", "value", (F.least("own", "other") * F.col("parts")
                                         + F.greatest("own", "other")).alias("part"), "fingerprint"))
    return (dealt.repartition("blocks", "value", "part")
            .sortWithinPartitions("blocks", "value", "part", "fingerprint")
            .mapInArrow(lambda batches: _link(batches, max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are chained by small distances.

    Returns one row per input row: doc_id, fingerprint (signed 64 bits) and
    component_id, the smallest doc_id of the group.  Equal fingerprints are
    linked, those of texts without words (missing ones too) included.  Repeated
    rows get the same answer; a row without doc_id joins a group without naming
    it, and a group of such rows alone has no component_id.  Other columns are
    not read.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "prints")
    roots = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    rooted = saved(distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                   .withColumn("root", F.coalesce("root", "fingerprint")), "roots")
    # Written out before each join, so that a group with very many rows can be split over tasks.
    named = saved(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "groups")
    members = saved(rooted.join(named, "root").select("fingerprint", "component_id"), "members")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")
