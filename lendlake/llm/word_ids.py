"""Token ids of texts, gathered from the ids of their distinct words.

Most words of a corpus are repeats. Arrow numbers the words of a batch, a table
has each new one encoded once, and numpy puts the ids in the order of the texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: Words and characters that a table holds before it starts anew. They bound its memory, not its results.
MOST_WORDS, MOST_CHARACTERS = 300_000, 8 << 20


def gather(flat: np.ndarray, starts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs `at` of `flat`, one after the other, and where each begins, with the end of the last. Run n is flat[starts[n]:starts[n + 1]]."""
    lengths = starts[at + 1] - starts[at]
    before = np.concatenate([[0], np.cumsum(lengths)])
    return flat[np.repeat(starts[at] - before[:-1], lengths) + np.arange(before[-1])], before


class WordIds:
    """`encode` gets new words. It gives them back in the order of its choice, all their ids in one array, and how many each has."""

    def __init__(self, encode: Callable[[list[str]], tuple[list[str], np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.characters, self.ids, self.starts = 0, np.zeros(0, np.int32), np.zeros(1, np.int64)

    def of(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, one after the other, and the place of each word's first id, with the end of the last."""
        if len(self.numbers) > MOST_WORDS or self.characters > MOST_CHARACTERS:
            self.clear()
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.numbers]
        if new:
            new, ids, counts = self.encode(new)
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.characters += sum(map(len, new))
            self.ids = np.concatenate([self.ids, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        at = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        return gather(self.ids, self.starts, at)
