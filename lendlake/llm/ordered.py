"""Hashes of values too long to hold: the pieces of a key stream through in order."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame


def stream_digests(ordered: DataFrame, key: str, piece: str, separator: str) -> DataFrame:
    """SHA-256 (lowercase hex) of each key's pieces, joined by `separator`: one row (key, sha256).

    The rows of a key must follow each other within a partition, in their order.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running, kind = None, None, None
        for batch in batches:
            keys, digests, kind = [], [], batch[0].type
            for k, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                if running is not None and k == now:
                    running.update((separator + text).encode())
                    continue
                if running is not None:
                    keys.append(now)
                    digests.append(running.hexdigest())
                now, running = k, sha256(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())], names=[key, "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([running.hexdigest()])], names=[key, "sha256"])

    return ordered.select(key, piece).mapInArrow(digest, f"{key} {ordered.schema[key].dataType.simpleString()}, sha256 string")


def ordered_digests(rows: DataFrame, key: str, order: str, piece: str, separator: str) -> DataFrame:
    """As stream_digests(), for rows in any order: they are brought into ascending order of `order` first."""
    return stream_digests(rows.repartition(key).sortWithinPartitions(key, order), key, piece, separator)
