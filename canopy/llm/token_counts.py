"""Token counts of a SentencePiece BPE model without materialising token ids.

No piece of such a model holds a space after another character, so merges
never cross from a word into the space before the next one.  A text is
therefore cut into pre-tokens there.  The pieces of each distinct pre-token of
the corpus are counted once, and a document's count is the sum over its
pre-token frequencies joined to them.

Words are very uneven: a few make up most of every text.  Those, at most
``1 / frequent`` of them by their definition, are joined where the text is
read; only the frequencies of the others are shuffled, and none of them is hot.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.work import saved, whole_text

# The model writes spaces as U+2581, so that character in a text acts as one.
_SPACE = "▁"
_PRE_TOKENS = re.compile(b" ( *[^ ]*)")


def _pre_tokens(text: bytes) -> list[bytes]:
    """The text cut before each word's space, which is left out."""
    return _PRE_TOKENS.findall(b" " + text.replace(_SPACE.encode(), b" ")) if text else []


def _key(pre_token: bytes) -> bytes:
    """A pre-token of up to 15 bytes itself, and the 16-byte digest of a longer one."""
    return pre_token if len(pre_token) < 16 else xxhash.xxh3_128_digest(pre_token)


def _cuts_at_spaces(model: sentencepiece.SentencePieceProcessor) -> bool:
    crossing = re.compile(f"[^{_SPACE}]{_SPACE}")
    return not any(crossing.search(model.id_to_piece(i)) for i in range(model.vocab_size()))


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _uses(held_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pre-tokens and their uses, added up over ``held_bytes`` of text at a time."""
    def table(uses: Counter[bytes]) -> pa.RecordBatch:
        words = sorted(uses)  # neighbours share their beginnings, which shrinks the shuffled files
        return pa.record_batch({"pre_token": pa.array(words, pa.binary()),
                                "uses": pa.array(map(uses.__getitem__, words), pa.int64())})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: Counter[bytes] = Counter()
        read = 0
        for text in (text.as_py() for batch in batches for text in batch["text"]):
            uses.update(_pre_tokens(text))
            read += len(text)
            if read > held_bytes:
                yield table(uses)
                uses.clear()
                read = 0
        if uses:
            yield table(uses)
    return add_up


def _pieces(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Key, uses and pieces of each distinct pre-token."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The model puts a space before what it is given: the one that was cut off.
        # An empty input doesn't get one, so a last space is counted behind a letter.
        last_space = len(encoder.encode("a ")) - len(encoder.encode("a"))
        for batch in _slices(batches, 1_000):
            words = batch["pre_token"].to_pylist()
            pieces = [len(ids) if word else last_space
                      for word, ids in zip(words, encoder.encode(words, num_threads=1))]
            yield pa.record_batch({"key": pa.array(map(_key, words), pa.binary()), "uses": batch["uses"],
                                   "pieces": pa.array(pieces, pa.int64())})
    return count


def _frequencies(known: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's pieces in known pre-tokens, and its frequencies of the others."""
    others = pa.list_(pa.struct([("key", pa.binary()), ("n", pa.int64())]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 256):
            sums, rest = [], []
            for text in batch["text"]:
                total, unknown = 0, []
                for word, n in Counter(_pre_tokens(text.as_py())).items():
                    key = _key(word)
                    pieces = known.get(key)
                    if pieces is None:
                        unknown.append({"key": key, "n": n})
                    else:
                        total += n * pieces
                sums.append(total)
                rest.append(unknown)
            yield pa.record_batch({"row": batch["row"], "doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                   "n_known": pa.array(sums, pa.int64()), "others": pa.array(rest, others)})
    return look_up


def token_counts(docs: DataFrame, model_path: str, frequent: float = 1e-6,
                 held_bytes: int = 32 << 20) -> DataFrame:
    """Tokens of every whole text, without begin, end or other added tokens.

    ``model_path`` is a SentencePiece BPE model readable by the Spark driver,
    which sends it to the executors.  Pre-tokens that make up at least the share
    ``frequent`` of all uses go to every task; a task adds up pre-tokens over
    ``held_bytes`` of text at a time.  The documents are read twice and must be
    the same both times.  Returns one row per input row: doc_id, n_bytes (UTF-8)
    and n_tokens.  Missing and empty texts have 0 of both, and repeated rows or
    ids and missing ids are counted row by row.  Other columns are not read.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    if not _cuts_at_spaces(sentencepiece.SentencePieceProcessor(model_proto=model)):
        raise ValueError("the model has pieces that span words; its texts can't be cut at spaces")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().cast("binary").alias("text"))
    distinct = (texts.select("text").mapInArrow(_uses(held_bytes), "pre_token binary, uses long")
                .groupBy("pre_token").agg(F.sum("uses").alias("uses")))
    # Sorted like the shuffled uses, for the same reason: here for the saved table and the join after it.
    pieces = saved(distinct.sortWithinPartitions("pre_token").mapInArrow(
        _pieces(model), "key binary, uses long, pieces long"), "pieces", "zstd")
    all_uses = pieces.agg(F.sum("uses")).first()[0] or 0
    is_frequent = F.col("uses") >= all_uses * frequent
    known = {bytes(r.key): r.pieces for r in pieces.where(is_frequent).select("key", "pieces").toLocalIterator()}

    # Written out, so that the row numbers stay as they are.
    rows = saved(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                              F.octet_length("text").cast("long").alias("n_bytes"), "text")
                 .mapInArrow(_frequencies(known), "row long, doc_id long, n_bytes long, n_known long, "
                                                  "others array<struct<key: binary, n: bigint>>"), "frequencies", "zstd")
    others = (rows.select("row", F.inline("others")).join(pieces.where(~is_frequent), "key")
              .groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("n_other")))
    return rows.join(others, "row", "left").select(
        "doc_id", "n_bytes", (F.col("n_known") + F.coalesce("n_other", F.lit(0))).alias("n_tokens"))
