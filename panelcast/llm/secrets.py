"""Secrets in texts: known forms, and random strings that a tokenizer can't shorten.

A byte-pair vocabulary holds frequent strings, so words take few tokens and
random characters take many. Runs of key-like characters with few characters
per token are reported, unless they are digests or identifiers, which look
random but keep nothing secret. Where words are joined to a secret, as in paths
and assignments, the stretch that looks random is reported.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import ship_package

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_HINT = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

# Runs that may be a key: a digit and a letter among at least twenty key characters.
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
# Hexadecimal digests of the common lengths (MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512),
# also with the name of their algorithm, and universally unique identifiers.
KNOWN = re.compile(
    r"(?:(?:md5|sha\d{1,3})[-_=])?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    re.IGNORECASE | re.ASCII,
)
# Fewer characters per token than this are taken for random, in so many characters at least.
RANDOM_RATIO = 2.0
SHORTEST = 20
# What stands between two signs is a word if it has so many characters per token.
WORD_RATIO = 3.0
DATED = re.compile(r"[0-9]+(?:T[0-9]+Z?)?")
PART = re.compile(r"[A-Za-z0-9]+|[+/_=-]")

# How the vocabulary's tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KINDS = ("assign", "access", "hex", "random")


def vocabulary(spark: SparkSession, path: str) -> bytes:
    """The bytes of a tiktoken rank file, from any place that Spark or Python can read."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as file:
        return file.read()


def encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def densest(places: list[int], low: int, high: int) -> tuple[int, int] | None:
    """The most random stretch of the tokens from ``low`` to ``high``, if one is random and long enough.

    ``places`` has where each token starts. A stretch is random if its level, the
    characters less RANDOM_RATIO for each token, falls from its start to its end.
    """
    best, found = 0.0, None
    top, first = low, low
    for last in range(low, high + 1):
        while places[last] - places[first] >= SHORTEST:
            if places[first] - RANDOM_RATIO * first > places[top] - RANDOM_RATIO * top:
                top = first
            first += 1
        fall = places[last] - places[top] - RANDOM_RATIO * (last - top)
        if first > low and fall < best:
            best, found = fall, (top, last)
    return found


def random_stretches(run: str, encoder) -> list[tuple[int, int]]:
    """(start, end) of what looks random in a run of key characters: all of it, or stretches between words."""

    def may_be_key(text: str) -> bool:
        return len(text) >= SHORTEST and RUN.fullmatch(text) is not None and not KNOWN.fullmatch(text)

    def is_word(text: str) -> bool:
        return len(text) >= WORD_RATIO * len(encoder.encode_ordinary(text))

    def is_random(text: str) -> bool:
        """Whether it is so without its signs, numbers, dates and short words, which also take many tokens."""
        pieces = [piece for piece in re.findall("[A-Za-z0-9]{4,}", text) if not DATED.fullmatch(piece)]
        return sum(map(len, pieces)) < RANDOM_RATIO * sum(len(encoder.encode_ordinary(piece)) for piece in pieces)

    if not may_be_key(run):
        return []
    tokens = encoder.encode_ordinary(run)
    if len(run) < RANDOM_RATIO * len(tokens):
        return [(0, len(run))]
    places = [0, *accumulate(len(encoder.decode_single_token_bytes(token)) for token in tokens)]
    stretches, rest = [], [(0, len(tokens))]
    while rest:
        low, high = rest.pop()
        if stretch := densest(places, low, high):
            stretches.append((places[stretch[0]], places[stretch[1]]))
            rest += [(low, stretch[0]), (stretch[1], high)]
    if not stretches:
        return []

    # The ends of a secret may look like parts of words: it goes on to the next word, less the sign between them.
    parts = [(m.start(), m.end(), is_word(m[0])) for m in PART.finditer(run)]
    starts = [start for start, _, _ in parts]
    found: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        i, j = bisect_right(starts, start) - 1, bisect_left(starts, end) - 1
        while parts[i][2] and parts[j][1] - parts[i][1] >= SHORTEST:
            i += 1
        while parts[j][2] and parts[j][0] - parts[i][0] >= SHORTEST:
            j -= 1
        while i and not parts[i - 1][2] and run[starts[i - 1]] != "=":
            i -= 1
        while j + 1 < len(parts) and not parts[j + 1][2]:
            j += 1
        if i and run[starts[i]] in "+/_=-":
            i += 1
        if j + 1 < len(parts) and run[starts[j]] in "+/_-":
            j -= 1
        start, end = starts[i], parts[j][1]
        if found and start < found[-1][1]:
            start, end = found[-1][0], max(end, found.pop()[1])
        found.append((start, end))
    return [(start, end) for start, end in found if may_be_key(run[start:end]) and is_random(run[start:end])]


def spans(text: str, encoder) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the secrets of a text, in order; kinds count as in ``KINDS``."""
    found = []
    if ASSIGN_HINT.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    taken = sorted(found)
    for m in RUN.finditer(text):
        # What known forms leave of the run.
        at = m.start()
        for start, _, end in [*(span for span in taken if span[0] < m.end() and m.start() < span[2]), (m.end(), 3, m.end())]:
            found += [(at + first, 3, at + last) for first, last in random_stretches(text[at:start], encoder)]
            at = max(at, end)
    return sorted(found)


def secret_spans(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per row: doc_id and ``spans``, the secrets of its whole text by start, then kind.

    A span has its kind, start and end; places count characters (code points) and
    the end is exclusive. Null and empty texts have none; other columns are ignored.
    """
    ship_package()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in batches:
            found = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans(text.as_py() or "", encoder)] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, span)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>")


def redacted(docs: DataFrame, ranks: bytes, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; overlapping ones by a single mask.

    All other columns stay as they are, but for ``n_chars``, which is counted
    again where a text changed.
    """
    ship_package()

    def clean(text: str | None, encoder) -> str | None:
        found = spans(text or "", encoder)
        if not found:
            return text
        out, end = [], 0
        for start, _, stop in found:
            if start >= end:
                out += [text[end:start], mask]
            end = max(end, stop)
        return "".join([*out, text[end:]])

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            old = batch.column(at)
            texts = [clean(text.as_py(), encoder) for text in old]
            batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            if (n := batch.schema.get_field_index("n_chars")) >= 0:
                sizes = [c.as_py() if new == before.as_py() else len(new) for c, new, before in zip(batch.column(n), texts, old)]
                batch = batch.set_column(n, batch.schema.field(n), pa.array(sizes, batch.schema.field(n).type))
            yield batch

    return docs.mapInArrow(mend, docs.schema)
