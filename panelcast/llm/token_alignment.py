"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text, with a space in front, into tokens of whole bytes.
Where a token of each ends at the same byte, a group ends; tokens whose byte
ranges overlap are linked. The libraries' spans give the cuts as they stand where
every character is one byte; elsewhere a character may be shared by several
tokens, and the bytes that each token decodes to refine the spans.

Neither tokenizer has a token that goes on past the end of a word into the next
space or line, so texts are cut there, each stretch is aligned once per task, and
a document is put together from its stretches.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import saved
from panelcast.llm.texts import slices
from panelcast.session import bounded_broadcast, ship_package

SPACE = "▁"
# A text can be cut between a character that is no white space and a space or line feed.
CUT = re.compile(r"(?<=\S)(?=[ \n])")
# Stretches that a task remembers at a time.
REMEMBERED = 200_000
# Stretches that the tokenizers read at once.
TOGETHER = 64
# A larger table of linked ids is joined by shuffling, not sent to all executors.
SENT_PAIRS = 2_000_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_values() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves, others count from 256."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Aligner:
    """Aligns stretches of text and remembers them by number.

    ``byte_level``: a tokenizers file (JSON); ``piece_model``: a sentencepiece model
    that puts a space sign in front of a text and writes unknown characters byte by byte.
    """

    def __init__(self, byte_level: bytes, piece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_buffer(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in pieces):
            raise ValueError("the vocabulary has pieces that go on after a space or line feed")
        value = byte_values()
        self.a_bytes = {i: bytes(value[c] for c in token) if value.keys() >= set(token) else token.encode() for token, i in self.a.get_vocab().items()}
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)]
        self.lone_space, self.unknown = self.b.piece_to_id(SPACE), self.b.unk_id()
        # Ids as text with what can follow them in a list of groups.
        self.a_size = max(self.a_bytes) + 1
        self.written = [f"{i}{sign}" for size, signs in ((self.a_size, ",|"), (len(pieces), ",;")) for i in range(size) for sign in signs]
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, len(COUNTS)), np.int64)
        self.spoilt = np.zeros(0, bool)  # stretches that a tokenizer doesn't give back
        self.loose = np.zeros(0, bool)  # keys that are no stretch by themselves
        self.links = np.zeros(0, np.int64)
        self.bounds = np.zeros(1, np.int64)

    def tokens(self, texts: list[str]) -> Iterator[tuple[list[int], list[int], list[int], list[int]] | None]:
        """Per text, which starts with a space or line feed: ids by both tokenizers, and where their tokens end in bytes.

        None for a text whose tokens don't give it back.
        """
        first = self.a.encode_batch(texts, add_special_tokens=False)
        second = self.b.encode([text.removeprefix(" ") for text in texts], return_type="proto", num_threads=1)
        for text, one, two in zip(texts, first, second):
            skip = text[0] != " "  # a space sign is put in front of every text
            a, pieces = one.ids, [(piece.id, piece.end) for piece in two.pieces][skip:] or [(self.lone_space, 0)]
            b = [i for i, _ in pieces]
            if text.isascii() and self.unknown not in b:
                a_ends, b_ends = [end for _, end in one.offsets], [end + (not skip) for _, end in pieces]
                if a_ends[-1] == b_ends[-1] == len(text):
                    yield a, b, a_ends, b_ends
                    continue
            a_parts, b_parts = list(map(self.a_bytes.__getitem__, a)), list(map(self.b_bytes.__getitem__, b))
            same = b"".join(a_parts) == b"".join(b_parts) == text.encode()
            yield (a, b, list(accumulate(map(len, a_parts))), list(accumulate(map(len, b_parts)))) if same else None

    def learn(self, keys: list[str]) -> None:
        """Align new stretches, side by side in longer texts."""
        stretches = [key if key[:1] in (" ", "\n") else " " + key for key in keys]
        ends = np.cumsum([len(stretch.encode()) for stretch in stretches])
        # White space at the end of a stretch must not meet that of another.
        starts = [0]
        for i, stretch in enumerate(stretches, 1):
            if i - starts[-1] == TOGETHER or stretch[-1].isspace():
                starts.append(i)
        runs = list(zip(starts, [*starts[1:], len(stretches)]))[: len(starts) - (starts[-1] == len(stretches))]
        cuts, bases = [], []
        for (start, end), cut in zip(runs, self.tokens(["".join(stretches[start:end]) for start, end in runs])):
            alone = [cut] if cut or end - start == 1 else self.tokens(stretches[start:end])
            for i, found in enumerate(alone, start):
                if found:
                    cuts.append(found)
                    bases.append(ends[i - 1] if i else 0)
        (a, a_sizes), (b, b_sizes), (a_ends, _), (b_ends, _) = (joined([cut[i] for cut in cuts]) for i in range(4))
        a_ends += np.repeat(np.array(bases, np.int64), a_sizes)
        b_ends += np.repeat(np.array(bases, np.int64), b_sizes)
        n_a, n_b = (np.diff(np.searchsorted(x, ends, side="right"), prepend=0) for x in (a_ends, b_ends))
        # Between two neighbouring ends, whosever they are, lies the overlap of one token of each.
        overlaps = np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, overlaps)] << 32 | b[np.searchsorted(b_ends, overlaps)]
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        # A group's tokens of the first kind are written before those of the second.
        a_until, b_until = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (a_last, b_last))
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + b_until[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        written[np.arange(len(b)) + a_until[np.cumsum(b_last) - b_last + 1]] = 2 * (self.a_size + b) + b_last
        parts = list(map(self.written.__getitem__, written.tolist()))
        bounds = np.cumsum([0, *(n_a + n_b)]).tolist()
        self.groups += ["".join(parts[start:end]) for start, end in zip(bounds, bounds[1:])]
        n_groups = np.diff(np.concatenate([[0], np.cumsum(a_last)])[np.cumsum([0, *n_a])])
        n_links = np.diff(np.searchsorted(overlaps, ends, side="right"), prepend=0)
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, n_links], axis=1)])
        self.spoilt = np.concatenate([self.spoilt, n_a == 0])
        self.loose = np.concatenate([self.loose, [not (rest := key.removeprefix("\n")) or rest[0].isspace() or rest[-1].isspace() for key in keys]])
        self.links = np.concatenate([self.links, links])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(n_links)])

    def number(self, texts: list[list[str]]) -> list[np.ndarray]:
        new = list(set(chain.from_iterable(texts)).difference(self.numbers))
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        for start in range(0, len(new), 20_000):
            self.learn(new[start : start + 20_000])
        return [np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys)) for keys in texts]

    def stretches(self, texts: list[str]) -> list[np.ndarray]:
        """Numbers of each text's stretches; none for an empty text and one that a tokenizer doesn't give back."""
        # Most texts have single spaces and line feeds only: these are cut quickly, the others by the pattern.
        found = self.number([text.replace("\n", " \n").split(" ") if text else [] for text in texts])
        again = [i for i, numbers in enumerate(found) if self.loose[numbers].any()]
        if again:
            exact = [CUT.split(" " + texts[i]) for i in again]
            keys = [[s[1:] if s[0] == " " and s[1:2] not in ("", " ", "\n") else s for s in stretches] for stretches in exact]
            for i, numbers in zip(again, self.number(keys)):
                found[i] = numbers
        return [numbers[:0] if self.spoilt[numbers].any() else numbers for numbers in found]

    def linked(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of ids that the stretches link, and how many links each has."""
        sizes = self.bounds[numbers + 1] - self.bounds[numbers]
        starts = np.repeat(self.bounds[numbers] - np.cumsum(sizes) + sizes, sizes)
        return np.unique(self.links[starts + np.arange(len(starts))], return_counts=True)


def joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in one array, and how many each list has."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum()), sizes


def aligned_documents(docs: DataFrame, byte_level: bytes, piece_model: bytes) -> DataFrame:
    """Per row: row, doc_id, n_a, n_b, n_groups, n_links, ``groups``, ``pair`` and ``times``.

    ``groups`` lists the groups as ``a1,a2|b1;a3|b2,b3``. ``pair`` holds each two ids
    that some link joins, the first in the upper 32 bits, and ``times`` the number of
    these links. ``row`` numbers the rows of the result, which is written once.

    A null or empty text, and one that a tokenizer doesn't give back byte by byte,
    has no tokens: its counts are 0 and its groups empty. Repeated rows count as
    documents of their own; other columns are ignored. Special tokens' strings in a
    text are ordinary text.
    """
    ship_package()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, piece_model)
        gc.disable()  # there are millions of strings and no cycles among them
        for batch in batches:
            for part, texts in slices(batch, size=2_000_000):
                if len(aligner.numbers) > REMEMBERED:
                    aligner.clear()
                found = aligner.stretches([text.decode() for text in texts])
                counts = np.array([aligner.counts[numbers].sum(axis=0) for numbers in found], np.int64)
                groups = ["".join(map(aligner.groups.__getitem__, numbers.tolist()))[:-1] for numbers in found]
                links = [pa.array(x, pa.list_(pa.int64())) for x in zip(*map(aligner.linked, found))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, counts.T), pa.array(groups), *links], names=["doc_id", *COUNTS, "groups", "pair", "times"])
        gc.enable()

    schema = f"doc_id bigint, {', '.join(f'{name} bigint' for name in COUNTS)}, groups string, pair array<bigint>, times array<bigint>"
    found = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(align, schema)
    return saved(found.withColumn("row", F.monotonically_increasing_id()))


def link_scores(aligned: DataFrame, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """(row, n_best, count_sum) of each row of ``aligned_documents`` that has links.

    ``count_sum`` adds up, over all links, how many documents link the same two ids;
    ``n_best`` counts the links to an id that the first one is linked to in most
    documents, ties included. A table of linked ids with at most ``sent_pairs`` rows
    is sent to all executors; a larger one is shuffled.
    """
    # Each document has a pair once, so its rows are the documents with the pair.
    pairs = saved(aligned.select(F.explode("pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")))
    a = F.shiftright("pair", 32).alias("a")
    most = F.broadcast(pairs.groupBy(a).agg(F.max("documents").alias("most")))  # a row per id of the first vocabulary at most
    ranked = pairs.withColumn("a", a).join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).cast("bigint").alias("best"))
    links = aligned.select("row", F.explode(F.arrays_zip("pair", "times")).alias("link")).select("row", "link.*")
    return links.join(bounded_broadcast(ranked, sent_pairs), "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
    )
