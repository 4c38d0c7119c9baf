"""Words of whole texts in Arrow batches, and the deterministic split of documents.

A word is a maximal run of bytes other than space and the control characters
9 to 13; these are exactly the bytes at which ``bytes.split()`` cuts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Texts are taken from a batch in slices of about so many bytes, however long they are.
SLICE_BYTES = 8_000_000


def remainder(key: str, parts: int) -> Column:
    """crc32 of the key's text modulo ``parts``: a split that never changes; 0 for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts, F.lit(0))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of ``batch`` with about ``size`` bytes of text, given as UTF-8; a null text is empty."""
    texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
    start = taken = 0
    for i, text in enumerate(texts):
        taken += len(text)
        if taken >= size or i == len(texts) - 1:
            yield batch.slice(start, i + 1 - start), texts[start : i + 1]
            start, taken = i + 1, 0


class WordNumbers(dict):
    """Numbers words in order of appearance, so that work on a word is done once per task."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def number(self, documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words, and where each document's words start (one more for the end)."""
        bounds = np.zeros(len(documents) + 1, np.int64)
        np.cumsum([len(words) for words in documents], out=bounds[1:])
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(documents)), np.int64, bounds[-1])
        return numbers, bounds

    def since(self, count: int) -> list[bytes]:
        """The words that came after the first ``count``."""
        return list(islice(self, count, None)) if count else list(self)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (rows) between successive ``bounds``; 0 where there are none."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
