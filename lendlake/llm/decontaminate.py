"""Finding and removing benchmark passages in training text.

The word windows of the test items form a hash set that every task holds while
it scans the windows of its documents. A hit is verified word by word. The set
is built from blocks of test items of bounded size: a benchmark beyond
`block_bytes` is scanned block by block, each pass adding its hits to those
found before.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.frames import dealt, read
from lendlake.llm.wordhash import ALPHANUMERIC, Words, windows, word_slices
from lendlake.sinks.paths import materialize

BLOCK_BYTES = 32 << 20
_FILTER_BITS = 20
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if ALPHANUMERIC[b] else 32 for b in range(256))


def _plain(data: bytes) -> bytes:
    """Lower-case words joined by one space."""
    return b" ".join(data.translate(_PLAIN).split())


class ItemWindows:
    """The windows of some test items, by width: sorted hashes, the item of each, and its words."""

    def __init__(self, texts: pa.Array, width: int):
        found: dict[int, list[tuple[int, int, bytes]]] = {}
        for words in word_slices(texts, ALPHANUMERIC, lower=True):
            data, counts = words.data.tobytes(), np.diff(words.first)
            for size in np.unique(np.minimum(counts, width)).tolist():
                if not size:
                    continue
                starts, hashes = windows(words, size)
                owner = words.owners()[starts]
                fits = np.minimum(counts, width)[owner] == size
                for i, h, o in zip(starts[fits].tolist(), hashes[fits].tolist(), owner[fits].tolist()):
                    found.setdefault(size, []).append((h, words.docs[o], _plain(data[words.starts[i]:words.ends[i + size - 1]])))
        self.by_width = {}
        for size, rows in found.items():
            rows.sort()
            hashes = np.array([h for h, _, _ in rows], np.uint64)
            maybe = np.zeros(1 << _FILTER_BITS, bool)
            maybe[hashes & np.uint64((1 << _FILTER_BITS) - 1)] = True
            self.by_width[size] = hashes, maybe, [(item, text) for _, item, text in rows]

    def hits(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(first word, width, item) for every window of the documents that is a window of an item."""
        data = words.data.tobytes()
        for size, (hashes, maybe, rows) in self.by_width.items():
            starts, seen = windows(words, size)
            chosen = np.flatnonzero(maybe[seen & np.uint64((1 << _FILTER_BITS) - 1)])
            low, high = (np.searchsorted(hashes, seen[chosen], side) for side in ("left", "right"))
            real = high > low
            for at, a, b in zip(starts[chosen[real]].tolist(), low[real].tolist(), high[real].tolist()):
                text = _plain(data[words.starts[at]:words.ends[at + size - 1]])
                for item, own in rows[a:b]:
                    if own == text:
                        yield at, size, item


def _without(data: bytes, starts: np.ndarray, ends: np.ndarray, hit: np.ndarray) -> bytes:
    """The text without its runs of hit words; everything between two words of a run goes with them."""
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    kept, at = [], 0
    for a, b in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()):
        kept.append(data[at:starts[a]])
        at = ends[b - 1]
    return b"".join([*kept, data[at:]])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, carry: Sequence[str] = (),
                            text: str = "text", item_id: str = "item_id", item_text: str = "text",
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Marks the words of each document that lie in a `width`-word window of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. An item of fewer words is one window of its own length.
    Returns one row for each row of `docs`: `carried` (a struct of the columns
    named in `carry`), n_words and n_hit (long), items (the ids of items found,
    as sorted distinct strings) and clean_text (the text without hit words).

    A null text has no words, no hits and a null clean_text. Items without
    words never match; an item without an id marks words but is not listed.
    Extra columns on either side are ignored unless carried.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    carried = F.struct(*[F.col(c) for c in carry]) if carry else F.struct(F.lit(None).cast("int").alias("none"))
    found = docs.select(carried.alias("carried"), F.col(text).alias("text"), F.lit(None).cast("binary").alias("hit"),
                        F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        own = items.where(dealt("text", blocks) == block).toArrow()
        shared = spark.sparkContext.broadcast((own["id"].to_pylist(), ItemWindows(own["text"], width)))
        found = found.mapInArrow(_scanner(shared), found.schema)
        if block + 1 < blocks:
            found, _ = materialize(found, "benchmark-hits")
    schema = f"carried {found.schema['carried'].dataType.simpleString()}, n_words long, n_hit long, items array<string>, clean_text string"
    return found.mapInArrow(_summary, schema)


def _scanner(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, index = shared.value
        for batch in batches:
            hits, items = [], []
            before = zip(batch["hit"].to_pylist(), batch["items"].to_pylist())
            for words in word_slices(batch["text"], ALPHANUMERIC, lower=True):
                mark, of = np.zeros(len(words.hashes), bool), [set() for _ in words.docs]
                owner = words.owners()
                for at, size, item in index.hits(words):
                    mark[at:at + size] = True
                    if ids[item] is not None:
                        of[owner[at]].add(ids[item])
                for a, b, new, (old, known) in zip(words.first[:-1], words.first[1:], of, before):
                    own = mark[a:b] | np.frombuffer(old, bool) if old is not None else mark[a:b]
                    hits.append(own.tobytes() if own.any() else None)
                    items.append(sorted(new.union(known)) if new else known)
            yield pa.RecordBatch.from_arrays([batch["carried"], batch["text"], pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))],
                                             names=batch.schema.names)
    return scan


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_hit, clean = [], [], []
        rows = zip(batch["hit"].to_pylist(), batch["text"])
        for words in word_slices(batch["text"], ALPHANUMERIC):
            for a, b, (hit, text) in zip(words.first[:-1], words.first[1:], rows):
                n_words.append(int(b - a))
                text = text.as_py()
                if hit is None:
                    n_hit.append(0)
                    clean.append(text)
                    continue
                hit, raw = np.frombuffer(hit, bool), text.encode()
                base = len(raw) and words.starts[a] - _lead(raw)
                n_hit.append(int(hit.sum()))
                clean.append(_without(raw, words.starts[a:b] - base, words.ends[a:b] - base, hit).decode())
        yield pa.RecordBatch.from_arrays([batch["carried"], pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), batch["items"], pa.array(clean, pa.string())],
                                         names=["carried", "n_words", "n_hit", "items", "clean_text"])


def _lead(raw: bytes) -> int:
    """Bytes before the first word."""
    return int(np.argmax(ALPHANUMERIC[np.frombuffer(raw, np.uint8)]))


def contamination(spark: SparkSession, location: str) -> DataFrame:
    """For every document: words, words inside 10-word benchmark windows, and a digest of the items they come from."""
    found = find_benchmark_passages(read(spark, location, "documents"), read(spark, location, "benchmark"), carry=["doc_id"])
    return found.select("carried.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
