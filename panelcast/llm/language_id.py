"""Language of texts by prediction by partial matching.

For each language, a tree of byte contexts of up to ``ORDER`` bytes holds how
often each byte followed. A byte is coded in the longest context that has seen
it; each longer one costs an escape. The counts are frozen after training, so
the code length of a word is always the same and is computed once per task. The
language with the shortest code for a whole text is its prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import WordNumbers, remainder, slices, sums
from panelcast.session import bounded_broadcast, ship_package

ORDER = 4
# About so many documents of each language are used for training.
SAMPLE = 1000
REMEMBERED = 500_000
UNDETERMINED = "und"


def windows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each word, and the space after it, with the bytes before it.

    A window is a number: how many bytes of context there are (the first is a
    space), then these bytes, then the byte itself. Also the start of each word.
    """
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    place = np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts))
    context = np.minimum(place + 1, ORDER)
    key = data[1 : starts[-1] + 1].copy()
    for back in range(1, ORDER + 1):
        before = data[np.maximum(np.arange(starts[-1]) + 1 - back, 0)]
        key |= np.where(back <= context, before, 0) << (8 * back)
    return context << 48 | key, starts


def shortened(keys: np.ndarray, order: int) -> np.ndarray:
    """Windows with only the last ``order`` bytes of their context."""
    return order << 48 | keys & ((1 << 8 * (order + 1)) - 1)


class ContextTrees(NamedTuple):
    """Costs in bits, one column per language; the last row of each table is for absent keys."""

    languages: list[str]
    seen: np.ndarray
    seen_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    def bits(self, words: list[bytes]) -> np.ndarray:
        """Code length of each word in each language."""
        keys, starts = windows(words)
        keys, at = np.unique(keys, return_inverse=True)
        total = np.zeros((len(keys), len(self.languages)))
        open_ = np.ones(total.shape, bool)

        def rows(table: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            found = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
            return np.where(table[found] == wanted, found, len(table))

        for order in range(ORDER, -1, -1):
            short = shortened(keys, order)
            fits = (keys >> 48 >= order)[:, None]
            seen = self.seen_bits[rows(self.seen, short)]
            coded = open_ & fits & np.isfinite(seen)
            total[coded] += seen[coded]
            open_ &= ~coded
            escape = self.escape_bits[rows(self.contexts, short >> 8)]
            total += np.where(open_ & fits, escape, 0)
        total += np.where(open_, 8.0, 0)
        return sums(total[at], starts)


def trained_trees(texts: DataFrame, sample: int = SAMPLE) -> ContextTrees:
    """Trees from rows with ``text`` and ``lang``; about ``sample`` whole texts of each language.

    Which texts are used depends on a hash of the text alone.
    """
    ship_package()
    texts = texts.where("text is not null and lang is not null").select("lang", "text")
    sizes = texts.groupBy("lang").count()
    pick = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    # With a row per language, the sizes go to the texts, which stay where they are.
    chosen = texts.join(bounded_broadcast(sizes), "lang").where(pick * F.col("count") < sample).select("lang", F.lower("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, lower in slices(batch):
                languages = np.array(part.column("lang").to_pylist(), object)
                for language in dict.fromkeys(languages):
                    words = [w for text, own in zip(lower, languages == language) if own for w in text.split()]
                    keys, _ = windows(words)
                    for order in range(ORDER + 1):
                        found, n = np.unique(shortened(keys[keys >> 48 >= order], order), return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(n)], names=["lang", "key", "n"])

    counts = chosen.mapInArrow(count, "lang string, key bigint, n bigint").groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    counts["context"] = counts["key"] // 256
    languages = sorted(counts["lang"].unique())
    by_context = counts.groupby(["lang", "context"])["n"].agg(["sum", "size"]).reset_index()
    by_context["all"] = by_context["sum"] + by_context["size"]
    counts = counts.merge(by_context, on=["lang", "context"])

    def table(rows: pd.DataFrame, key: str, bits: np.ndarray, absent: float) -> tuple[np.ndarray, np.ndarray]:
        wide = rows.assign(bits=bits).pivot(index=key, columns="lang", values="bits").reindex(columns=languages).sort_index()
        return wide.index.to_numpy(np.int64), np.vstack([wide.fillna(absent).to_numpy(float), np.full((1, len(languages)), absent)])

    seen = table(counts, "key", -np.log2(counts["n"] / counts["all"]), np.inf)
    escapes = table(by_context, "context", -np.log2(by_context["size"] / by_context["all"]), 0.0)
    return ContextTrees(languages, *seen, *escapes)


def predicted_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Per row: doc_id, ``lang_pred`` and ``score``.

    The score is the language's share if each were as likely before the text was
    read. A text that is null or has no letter is ``und`` with score 0; so is
    every text if no language was learnt. Of equal code lengths, the first
    language by name wins. Other columns are ignored.
    """
    ship_package()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, bits = WordNumbers(), np.empty((0, len(trees.languages)))
        for batch in batches:
            for part, lower in slices(batch):
                if len(words) > REMEMBERED:
                    words, bits = WordNumbers(), bits[:0]
                numbers, bounds = words.number([text.split() for text in lower])
                if len(words) > len(bits) and trees.languages:
                    bits = np.concatenate([bits, trees.bits(words.since(len(bits)))])
                found, scores = [], []
                for text, start, end in zip(lower, bounds[:-1].tolist(), bounds[1:].tolist()):
                    if not trees.languages or not any(map(str.isalpha, text.decode())):
                        found.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    length = bits[numbers[start:end]].sum(axis=0)
                    best = int(length.argmin())
                    found.append(trees.languages[best])
                    scores.append(float(1 / np.exp2(np.maximum(length[best] - length, -1000)).sum()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.lower("text").alias("text")).mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def document_languages(docs: DataFrame) -> DataFrame:
    """Languages of all documents, learnt from ``lang`` of those whose remainder (crc32 modulo 3) is not 1."""
    return predicted_languages(docs, trained_trees(docs.where(remainder("doc_id", 3) != 1)))
