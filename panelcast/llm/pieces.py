"""Encoding texts with a merge-type SentencePiece vocabulary, and decoding the ids.

A text is a sequence of symbols, at first its characters. An agenda holds the
neighbouring pairs that the vocabulary knows as one piece; the best-scored pair,
the leftmost among equals, is merged until none is left. No piece has a space
sign after another character, so a text can be cut before each space, and the
result for a stretch is remembered within the task. New stretches of ordinary
length are merged side by side, one agenda per row of a matrix. Each is also
encoded and decoded by the sentencepiece library, and a difference is an error.
"""

from __future__ import annotations

import gc
import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import ship_package

SPACE = "▁"
STRETCH = re.compile(f"{SPACE}+[^{SPACE}]*")
# Stretches whose ids a task remembers at a time: each takes some 350 bytes.
REMEMBERED = 400_000
# Stretches of at most so many characters are merged side by side.
SHORT = 32
NEVER = np.iinfo(np.int32).max


class Numbers(dict):
    """Symbols as numbers: a piece's id; characters that are no piece count from 2**24."""

    def __missing__(self, character: str) -> int:
        return ord(character) + (1 << 24)


class PieceCoder:
    """Encoder and decoder for the model file in ``model``.

    The model must leave texts as they are, but for a space sign in front and in
    place of each space, and must spell unknown characters byte by byte.
    """

    def __init__(self, model: bytes, remembered: int = REMEMBERED) -> None:
        import sentencepiece

        self.remembered = remembered

        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        self.bytes = [str(lib.piece_to_id(f"<0x{byte:02X}>")) for byte in range(256)]
        plain = [i for i in range(size) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that go on after a space")
        ranks = {score: rank for rank, score in enumerate(sorted({-lib.get_score(i) for i in plain}))}
        self.order = {piece: ranks[-lib.get_score(i)] for piece, i in self.ids.items()}
        self.surface = {str(i): piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.surface |= {number: bytes([byte]) for byte, number in enumerate(self.bytes)}
        self.end = str(lib.eos_id())
        self.known: dict[str, tuple[str, str]] = {}
        self.numbers = Numbers(self.ids)
        self._pair_table()

    def _pair_table(self) -> None:
        """All ways to make a piece of two symbols, as sorted numbers with order and result."""
        pairs = [
            (self.ids[piece[:cut]] << 32 | self.ids[piece[cut:]], self.order[piece], i)
            for piece, i in self.ids.items()
            for cut in range(1, len(piece))
            if piece[:cut] in self.ids and piece[cut:] in self.ids
        ]
        table = np.array(sorted(pairs), np.int64).reshape(-1, 3)
        self.pair, self.pair_order, self.pair_id = table[:, 0].copy(), table[:, 1].astype(np.int32), table[:, 2].astype(np.int32)
        # Characters that only occur within pieces are left to the agenda of a single stretch.
        self.inner = {c for piece in self.ids for c in piece}.difference(self.ids)

    def merged(self, stretch: str) -> list[str]:
        """Ids of one stretch of text, whose spaces are space signs."""
        order = self.order
        symbols: list[str] = list(stretch)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda = [(order[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in order]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            # A pair is out of date if one of its symbols has been merged since.
            if right >= len(symbols) or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = right = after[right]
            if right < len(symbols):
                before[right] = left
                if (new := pair + symbols[right]) in order:
                    heapq.heappush(agenda, (order[new], left, new))
            if (previous := before[left]) >= 0 and (new := symbols[previous] + pair) in order:
                heapq.heappush(agenda, (order[new], previous, new))
        ids: list[str] = []
        for symbol in symbols:
            ids += [str(self.ids[symbol])] if symbol in self.ids else [self.bytes[byte] for byte in symbol.encode()]
        return ids

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order and id of the piece that two symbols make; ``NEVER`` if none."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where(self.pair[at] == key, self.pair_order[at], NEVER), self.pair_id[at]

    def merged_rows(self, stretches: list[str]) -> list[list[str]]:
        """``merged`` for stretches of about one length."""
        n, width = len(stretches), max(map(len, stretches))
        sizes = np.fromiter(map(len, stretches), np.int64, n)
        symbols = np.full((n, width + 1), -1, np.int32)
        symbols[:, :width][np.arange(width) < sizes[:, None]] = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(stretches)), np.int32, sizes.sum())
        order, made = self.pairs(symbols[:, :-1], symbols[:, 1:])
        rows, columns = np.arange(n), np.arange(width)
        done = np.empty((n, width), np.int32)
        while len(rows):
            best = order.argmin(axis=1)
            each = np.arange(len(rows))
            busy = order[each, best] != NEVER
            done[rows[~busy]] = symbols[~busy, :-1]
            rows, symbols, order, made, best, each = rows[busy], symbols[busy], order[busy], made[busy], best[busy], each[: busy.sum()]
            symbols[each, best] = made[each, best]
            # What stands after the pair moves one place to the left.
            shift = columns + (columns > best[:, None])
            symbols[:, :-1] = np.take_along_axis(symbols, shift, 1)
            shift = np.minimum(shift, width - 1)
            order, made = np.take_along_axis(order, shift, 1), np.take_along_axis(made, shift, 1)
            order[:, -1] = NEVER
            for at in (np.maximum(best - 1, 0), best):
                order[each, at], made[each, at] = self.pairs(symbols[each, at], symbols[each, at + 1])
        lengths = (done >= 0).sum(axis=1).tolist()
        found = [list(map(str, row[:length])) for row, length in zip(done.tolist(), lengths)]
        for row in np.flatnonzero((done >= 1 << 24).any(axis=1)).tolist():
            characters = [chr(int(x) - (1 << 24)).encode() if len(x) > 7 else x for x in found[row]]
            found[row] = [y for x in characters for y in ([x] if isinstance(x, str) else map(self.bytes.__getitem__, x))]
        return found

    def learn(self, new: list[str]) -> None:
        """Encode and decode new stretches, given without their first space sign, and compare with the library."""
        short = [s for s in new if len(s) < SHORT and self.inner.isdisjoint(s)]
        short.sort(key=len)
        own = {s: self.merged(SPACE + s) for s in set(new).difference(short)}
        for start in range(0, len(short), 4096):
            part = short[start : start + 4096]
            own |= zip(part, self.merged_rows([SPACE + s for s in part]))
        theirs = self.library.encode(new, num_threads=1)
        texts = self.library.decode(theirs, num_threads=1) if new else []
        for stretch, ids, text in zip(new, theirs, texts):
            numbers = own[stretch]
            # The library gives an empty text no ids, where a longer text has a lone space sign.
            if stretch and numbers != list(map(str, ids)):
                raise ValueError(f"ids {numbers} of {stretch!r} differ from the library's {ids}")
            surface = b"".join(map(self.surface.__getitem__, numbers)).decode(errors="replace")
            if surface != " " + text:
                raise ValueError(f"ids {numbers} decode to {surface!r}, by the library to {text!r}")
            self.known[stretch] = " ".join(numbers), surface

    def encode(self, texts: list[str]) -> list[list[tuple[str, str]]]:
        """Per text and stretch: the decimal ids, joined by spaces, and what they decode to."""
        cut = []
        for text in texts:
            if SPACE in text or "  " in text or text[:1] == " ":
                cut.append([stretch[1:] for stretch in STRETCH.findall(SPACE + text.replace(" ", SPACE))])
            else:
                cut.append(text.split(" ") if text else [])
        used = set(chain.from_iterable(cut))
        fresh = used.difference(self.known)
        if len(self.known) + len(fresh) > self.remembered:
            self.known, fresh = {}, used
        self.learn(list(fresh))
        return [list(map(self.known.__getitem__, stretches)) for stretches in cut]

    def ids_text(self, encoded: list[tuple[str, str]]) -> str:
        """All ids of a text and the end id, joined by spaces."""
        return " ".join([*(ids for ids, _ in encoded), self.end])

    def decode(self, encoded: list[tuple[str, str]]) -> str:
        """The decoded text, without the space that encoding puts in front."""
        return "".join([surface for _, surface in encoded]).removeprefix(" ")


def encoded_documents(docs: DataFrame, model: bytes, remembered: int = REMEMBERED) -> DataFrame:
    """Per row: doc_id, ``n_tokens``, ``ids`` and ``decoded``.

    The whole text is encoded, with an end id after it; ``ids`` holds the decimal
    ids joined by single spaces, ``decoded`` the text that they decode to. A null
    text is empty and has the end id alone. Other columns are ignored. Tasks keep the
    ids of ``remembered`` stretches: more take memory, fewer take time.
    """
    ship_package()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.collect()  # what earlier tasks of this worker have left
        coder = PieceCoder(model, remembered)
        gc.disable()  # there are millions of strings and no cycles among them
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                encoded = coder.encode([t or "" for t in part.column("text").to_pylist()])
                ids = list(map(coder.ids_text, encoded))
                counts = pa.array([x.count(" ") + 1 for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), counts, pa.array(ids), pa.array(map(coder.decode, encoded), pa.string())], names=["doc_id", "n_tokens", "ids", "decoded"])
        gc.enable()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids string, decoded string")
