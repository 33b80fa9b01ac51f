"""Mixing sources to target weights, exactly and reproducibly.

The documents of a source are laid end to end in a random order and cut into
blocks of words.  A source's target gives its number of block draws.  A
splitting tree deals these quotas to the output shards: at each node the left
half of the shards gets a multivariate hypergeometric draw of the quotas.  Each
shard then takes its own stretch of the source's permuted blocks, so shards
never share a draw, and orders what it got at random.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.work import NO_ID, saved, whole_text

_WORD = r"[^\x20\x09-\x0D]+"
_PIECES = "array<struct<shard:int,place:long,first:long,words:long>>"


def fill_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, no share above ``most`` times its size; what is
    cut off is shared again among the others by weight."""
    targets = [0.0] * len(sizes)
    free = [i for i, n in enumerate(sizes) if n > 0]
    while free:
        weight = sum(weights[i] for i in free)
        over = [i for i in free if total * weights[i] / weight > most * sizes[i]]
        for i in over or free:
            targets[i] = most * sizes[i] if over else total * weights[i] / weight
        total -= sum(targets[i] for i in over)
        free = [i for i in free if i not in set(over)] if over else []
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Deal draws of each source to shards of equal size: a (shards, sources) table."""
    out = np.zeros((shards, len(quotas)), dtype=np.int64)
    ends = np.arange(shards + 1) * int(quotas.sum()) // shards

    def split(first: int, last: int, left: np.ndarray) -> None:
        if last - first == 1:
            out[first] = left
            return
        middle = (first + last) // 2
        rng = np.random.default_rng([seed, first, last])
        taken = rng.multivariate_hypergeometric(left, int(ends[middle] - ends[first]),
                                                method="marginals")
        split(first, middle, taken)
        split(middle, last, left - taken)

    split(0, shards, quotas)
    return out


def _stride(n: int) -> int:
    """A step that visits all of n blocks, spreading them evenly."""
    step = max(1, round(n * 0.6180339887))
    while math.gcd(step, n) > 1:
        step += 1
    return step


def mix_plan(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]], share: float = 1.5,
             most: float = 2.0, shards: int = 64, block_words: int = 512, seed: int = 7,
             shard_words: int = 20_000_000) -> DataFrame:
    """Decide which words of each document the mix takes, how often and where to.

    ``weigh`` gets the sources in code-point order, the missing one last, and
    returns their weights; ``share`` times all words are shared by them, with
    no source above ``most`` times its words.  Sources of few words are cut
    into smaller blocks than ``block_words``, so that each comes within a
    fraction of a percent of its target; above some 10^8 blocks in all, blocks
    grow instead.  One row per source goes through the Spark driver.  Where
    ``shards`` shards would hold more than ``shard_words`` words each, every one is cut
    into as many equal ones as it takes, with the same sources.

    Returns one row per input row: doc_id, text_hash, source, size (words; a
    missing or empty text has 0), source_size, target (its source's) and pieces,
    the runs of words taken: shard, place (their order in the shard), first
    (word) and words.  Equal input and seed give an equal mix.  Other columns
    are not read.
    """
    sized = saved(docs.select("doc_id", F.xxhash64(whole_text()).alias("text_hash"), "source",
                              F.regexp_count(whole_text(), F.lit(_WORD)).cast("long").alias("size")), "sizes")
    # A key that is never missing, so that plain joins work on it.
    sized = sized.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    totals = {r.source: (r.key, r.n, r.rows) for r in sized.groupBy("key", "source").agg(
        F.sum("size").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    sources = sorted((s for s in totals if s is not None)) + [None] * (None in totals)
    sizes = [totals[s][1] for s in sources]
    targets = fill_targets(sizes, weigh(sources), share * sum(sizes), most)
    # Numpy's draws take less than 10^9 blocks; at most twice as many as there are get drawn.
    coarse, fewest = max(block_words, sum(sizes) // 200_000_000), max(1, min(500, 200_000_000 // max(1, len(sizes))))
    widths = [max(1, min(coarse, n // fewest)) for n in sizes]
    parts = int(min(share, most) * sum(sizes)) // (shards * shard_words) + 1
    blocks = [-(-n // w) for n, w in zip(sizes, widths)]
    draws = np.array([min(round(t / w), math.ceil(most) * b)
                      for t, w, b in zip(targets, widths, blocks)], dtype=np.int64)
    ends = split_quotas(draws, shards, seed).cumsum(axis=0) if sources else []
    plan = docs.sparkSession.createDataFrame(
        [(totals[s][0], sizes[i], targets[i], widths[i], blocks[i], _stride(blocks[i]),
          [int(x) for x in ends[:, i]]) for i, s in enumerate(sources)],
        "key string, source_size long, target double, width long, blocks long, stride long, ends array<long>")

    # Where each document starts on its source's line: sums inside buckets of
    # bounded size, then over the buckets, so a large source takes many tasks.
    buckets = max(n for _, _, n in totals.values()) // 2_000 + 1 if totals else 1
    order = F.xxhash64(F.coalesce("doc_id", "text_hash"), F.lit(seed))
    dealt = sized.withColumn("order", order).withColumn("bucket", F.pmod("order", F.lit(buckets)))
    lines = Window.partitionBy("key", "bucket").orderBy("order", "doc_id", "size", "text_hash") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = dealt.groupBy("key", "bucket").agg(F.sum("size").alias("held")).withColumn(
        "before", F.sum("held").over(Window.partitionBy("key").orderBy("bucket")) - F.col("held"))
    placed = (dealt.withColumn("start", F.sum("size").over(lines) - F.col("size"))
              .join(before.drop("held"), ["key", "bucket"]).join(plan, "key")
              .withColumn("start", F.col("start") + F.col("before")))

    def piece(block, epoch):
        draw = epoch * F.col("blocks") + F.pmod(block * F.col("stride") + epoch * 7, F.col("blocks"))
        first = F.greatest(block * F.col("width") - F.col("start"), F.lit(0))
        end = F.least((block + 1) * F.col("width") - F.col("start"), F.col("size"))
        return F.struct(draw.alias("draw"), first.alias("first"), (end - first).alias("words"))

    epochs = F.array(*[F.lit(e).cast("long") for e in range(math.ceil(most))])
    touched = F.sequence(F.floor(F.col("start") / F.col("width")),
                         F.floor((F.col("start") + F.col("size") - 1) / F.col("width")))
    def dealt_to(draw):
        """The shard whose stretch of the source's draws holds this one; ``shards`` if none does."""
        return F.size(F.filter("ends", lambda end: end <= draw))

    def part_of(draw, shard):
        """The equal part of that stretch."""
        start = F.when(shard > 0, F.get("ends", shard - 1)).otherwise(F.lit(0))
        return F.floor((draw - start) * parts / (F.get("ends", shard) - start)) if parts > 1 else F.lit(0)

    drawn = F.transform(F.flatten(F.transform(touched, lambda b: F.transform(epochs, lambda e: piece(b, e)))),
                        lambda p: F.struct(dealt_to(p["draw"]).alias("shard"), p["draw"].alias("draw"),
                                           p["first"].alias("first"), p["words"].alias("words")))
    pieces = F.transform(F.filter(drawn, lambda p: p["shard"] < shards), lambda p: F.struct(
        p["shard"] * parts + part_of(p["draw"], p["shard"]), F.xxhash64("key", p["draw"], F.lit(seed)).alias("place"),
        p["first"], p["words"]))
    return placed.select("doc_id", "text_hash", "source", "size", "source_size", "target", F.when(
        F.col("size") > 0, pieces).otherwise(F.array()).cast(_PIECES).alias("pieces"))


def words_by_shard(pieces: str = "pieces"):
    """shard and words: what each shard takes of a document, repeats counted."""
    shards = F.array_sort(F.array_distinct(f"{pieces}.shard"))
    return F.transform(shards, lambda s: F.struct(s.alias("shard"), F.aggregate(
        pieces, F.lit(0).cast("long"), lambda total, p: total + F.when(p["shard"] == s, p["words"]).otherwise(0)).alias("words")))


def words_taken(pieces: str = "pieces"):
    """Words of a document that the mix takes, repeats counted."""
    return F.aggregate(pieces, F.lit(0).cast("long"), lambda total, p: total + p["words"])


def mixed_texts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: shard, place, doc_id, source, first (word) and the text of each piece.

    A shard's pieces stand in one partition, sorted by place, doc_id and first;
    pieces of one block have one place and so follow each other.  Documents meet
    their plan by doc_id and text, so missing and repeated ids are mixed like others.
    """
    word = re.compile(_WORD.encode())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = row["text"]
                starts = [m.start() for m in word.finditer(text)] + [len(text)]
                yield pa.RecordBatch.from_pylist(
                    [{"shard": p["shard"], "place": p["place"], "doc_id": row["doc_id"],
                      "source": source["source"], "first": p["first"],
                      "text": text[starts[p["first"]]:starts[p["first"] + p["words"]]].decode()}
                     for source in row["taken"] for p in source["pieces"]], schema=out)

    out = pa.schema([("shard", pa.int32()), ("place", pa.int64()), ("doc_id", pa.int64()),
                     ("source", pa.string()), ("first", pa.int64()), ("text", pa.string())])
    id_ = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id")
    plan = saved(plan.select("doc_id", "text_hash", "source", "pieces"), "mix-plan")
    shards = plan.agg(F.max(F.array_max("pieces.shard"))).first()[0] or 0
    # Equal rows are planned one by one, but cut together from one of them.
    taken = (plan.where(F.size("pieces") > 0).groupBy(id_, "text_hash")
             .agg(F.collect_list(F.struct("source", "pieces")).alias("taken")))
    texts = docs.select(id_, F.xxhash64(whole_text()).alias("text_hash"), whole_text().cast("binary").alias("text"))
    copy = F.row_number().over(Window.partitionBy("id", "text_hash").orderBy("id"))
    pieces = (texts.join(taken, ["id", "text_hash"]).withColumn("copy", copy).where("copy = 1")
              .select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "text", "taken")
              .mapInArrow(cut, "shard int, place long, doc_id long, source string, first long, text string"))
    return pieces.repartitionById(shards + 1, F.col("shard").cast("int")).sortWithinPartitions("shard", "place", "doc_id", "first")
