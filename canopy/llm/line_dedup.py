"""Deduplication of lines that can be extended and taken back.

An index remembers which documents hold which lines.  It consists of

- an exact table of references: for every line (by its 128-bit digest) the
  documents that hold it, appended to by each change, and
- sharded cuckoo filters, a few bytes a line, that know whether a line has no
  holder, one, or several.

Most lines of a collection stand in one document only.  The filters settle
those, so only lines that may be shared are looked up in the references.
Filters forget lines whose documents are removed, and the next document that
holds such a line gets it back.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.cuckoo import CuckooFilter
from canopy.llm.work import document_id, saved, whole_text
from canopy.sources.landing import landing_append, landing_scan

_REFERENCES = "line binary, holders array<long>, added boolean, version long"
_FILTERS = "shard int, stored binary, shards int, version long"


def line_key(line: bytes, shortest: int) -> bytes | None:
    """Digest of a line without outer white space and with A-Z lower-cased; none if
    fewer than ``shortest`` characters are left."""
    line = line.strip().lower()
    if len(line) < 4 * shortest and len(line.decode("utf-8", "replace")) < shortest:
        return None
    return xxhash.xxh3_128_digest(line)


def line_holders(docs: DataFrame, shortest: int) -> DataFrame:
    """line and holders, the documents that hold it: one row for each line of a batch of
    documents, so that a line which very many documents hold has few rows."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[bytes, set[int]] = defaultdict(set)
            for id_, text in zip(batch["id"].to_pylist(), batch["text"]):
                for key in {line_key(line, shortest) for line in text.as_py().split(b"\n")}:
                    if key is not None:
                        held[key].add(id_)
            yield pa.record_batch({"line": pa.array(held.keys(), pa.binary()),
                                   "holders": pa.array(map(list, held.values()), pa.list_(pa.int64()))})

    texts = docs.select(document_id().alias("id"), whole_text().cast("binary").alias("text"))
    return texts.mapInArrow(collect, "line binary, holders array<long>")


def _prints(lines: pa.ChunkedArray) -> np.ndarray:
    """A filter's fingerprints of lines; their shard comes from other bytes."""
    return np.frombuffer(b"".join(lines.to_pylist()), dtype="<u4")[::4]


class LineIndex:
    """The lines of a growing and shrinking collection of documents.

    ``path`` is a folder on shared storage; opening it again, in this or a later
    session, continues the same index.  Lines of fewer than ``shortest``
    characters are never repeats.  A shard takes about ``shard_lines`` lines of the
    first documents added, and grows with later ones.  Each change writes the
    filters anew in a folder of their version; older versions aren't read again.
    A change that failed can be repeated.
    """

    def __init__(self, spark: SparkSession, path: str, shortest: int = 10, shard_lines: int = 250_000):
        self.spark, self.path, self.shortest, self.shard_lines = spark, path, shortest, shard_lines

    def _references(self) -> DataFrame:
        return landing_scan(self.spark, f"{self.path}/references", _REFERENCES)

    def _filters(self) -> tuple[DataFrame, int, int]:
        """The newest filters, their number and their version; 0 of both in a new index."""
        filters = landing_scan(self.spark, f"{self.path}/filters", _FILTERS)
        version, shards = filters.agg(F.max("version"), F.max("shards")).first()
        return filters.where(F.col("version") == (version or 0)), shards or 0, version or 0

    def _by_shard(self, lines: DataFrame, shards: int):
        return lines.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int")).groupBy("shard")

    def _count(self, lines: DataFrame) -> DataFrame:
        """line and copies: at least how many documents hold it, up to 2."""
        filters, shards, _ = self._filters()
        if not shards:
            return lines.withColumn("copies", F.lit(0))

        def look_up(asked: pa.Table, stored: pa.Table) -> pa.Table:
            copies = CuckooFilter(stored["stored"][0].as_py() if stored.num_rows else None).count(_prints(asked["line"]))
            return pa.table({"line": asked["line"], "copies": pa.array(np.minimum(copies, 2), pa.int32())})

        return self._by_shard(lines.select("line"), shards).cogroup(filters.groupBy("shard")) \
            .applyInArrow(look_up, "line binary, copies int")

    def _held(self, lines: DataFrame, references: DataFrame) -> DataFrame:
        """line, first and last (holder) of those ``lines`` that any document still holds."""
        last = F.max(F.col("version") * 2 + F.col("added").cast("int"))
        holders = (references.join(lines.select("line"), "line", "left_semi")
                   .select("line", F.explode("holders").alias("holder"), "version", "added")
                   .groupBy("line", "holder").agg(last.alias("last")).where("last % 2 = 1"))
        return holders.groupBy("line").agg(F.min("holder").alias("first"), F.max("holder").alias("last"))

    def _change(self, docs: DataFrame, added: bool) -> None:
        filters, shards, version = self._filters()
        changed = saved(line_holders(docs, self.shortest).select(
            "line", "holders", F.lit(added).alias("added"), F.lit(version + 1).cast("long").alias("version")), "lines")
        shards = shards or 1 << max(8, (changed.count() // self.shard_lines).bit_length())
        ends = changed.groupBy("line").agg(F.min(F.array_min("holders")).alias("first"),
                                           F.max(F.array_max("holders")).alias("last"))
        several = F.when(F.col("first") < F.col("last"), 2).otherwise(1)
        if version:
            known = saved(self._count(ends), "known")
            fresh = ends.join(known.where("copies = 0"), "line", "left_semi") if added else ends.limit(0)
            maybe = known.where("copies > 0")
            # Lines that the filters know: their exact number of holders before and after.
            now = self._held(maybe, self._references().unionByName(changed)).select("line", several.alias("now"))
            before = self._held(maybe, self._references()).select("line", several.alias("before"))
            steps = now.join(before, "line", "full").select(
                "line", (F.coalesce("now", F.lit(0)) - F.coalesce("before", F.lit(0))).alias("step"))
            steps = steps.unionByName(fresh.select("line", several.alias("step"))).where("step != 0")
        else:
            steps = ends.select("line", several.alias("step"))

        def update(steps: pa.Table, stored: pa.Table) -> pa.Table:
            kept = CuckooFilter(stored["stored"][0].as_py() if stored.num_rows else None)
            if steps.num_rows:
                prints, step = _prints(steps["line"]), steps["step"].to_numpy()
                kept.remove(np.repeat(prints, np.maximum(-step, 0)))
                kept.add(np.repeat(prints, np.maximum(step, 0)))
                shard = steps["shard"][0].as_py()
            else:
                shard = stored["shard"][0].as_py()
            return pa.table({"shard": pa.array([shard], pa.int32()), "stored": pa.array([kept.stored()], pa.binary())})

        new = self._by_shard(steps, shards).cogroup(filters.groupBy("shard")).applyInArrow(
            update, "shard int, stored binary")
        # The filters go first: if the references are never written, they know too much, never too little.
        for table, rows in (("filters", new.select("*", F.lit(shards).alias("shards"), F.lit(version + 1).alias("version"))),
                            ("references", changed)):
            landing_append(rows, f"{self.path}/{table}")

    def add(self, docs: DataFrame) -> None:
        """Add documents (doc_id, text).  One that is there already may be added again."""
        self._change(docs, True)

    def remove(self, docs: DataFrame) -> None:
        """Take documents back, given with the doc_id and text that they were added with."""
        self._change(docs, False)

    def repeated(self, docs: DataFrame) -> DataFrame:
        """line, keeper (the smallest holder) and holders, the documents of ``docs`` in batches,
        for each line of ``docs`` that several documents of the index hold."""
        asked = saved(line_holders(docs, self.shortest), "lines")
        shared = self._count(asked.select("line").distinct()).where("copies > 1")
        keepers = self._held(shared, self._references()).where("first < last").select(
            "line", F.col("first").alias("keeper"))
        return asked.join(keepers, "line")


def without_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Drop every line that a document with a smaller doc_id in ``index`` holds, too.

    Lines end at line feeds and are equal but for white space at both ends and
    the case of A-Z; short ones always stay.  All copies inside the document that
    keeps a line stay as well.  Returns one row per input row: doc_id, n_lines,
    n_dropped and kept, the other lines joined by line feeds (bytes).  A missing or
    empty text is one empty line.  Rows with one doc_id count as one document;
    a row without doc_id is a document of its own, but for equal texts, and
    comes before all others.  ``docs`` should be in the index.  Other columns are not read.
    """
    shortest = index.shortest
    dropped = (index.repeated(docs).select("line", "keeper", F.explode("holders").alias("id"))
               .where(F.col("id") > F.col("keeper")).groupBy("id").agg(F.collect_list("line").alias("lines")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, kept = [], [], []
            for text, lines in zip(batch["text"], batch["lines"]):
                split = text.as_py().split(b"\n")
                drop = set(lines.as_py() or ())
                left = [x for x in split if line_key(x, shortest) not in drop] if drop else split
                sizes.append(len(split))
                gone.append(len(split) - len(left))
                kept.append(b"\n".join(left))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_lines": pa.array(sizes, pa.int64()),
                                   "n_dropped": pa.array(gone, pa.int64()), "kept": pa.array(kept, pa.binary())})

    texts = docs.select(document_id().alias("id"), F.col("doc_id").cast("long").alias("doc_id"),
                        whole_text().cast("binary").alias("text"))
    return texts.join(dropped, "id", "left").mapInArrow(
        cut, "doc_id long, n_lines long, n_dropped long, kept binary")
