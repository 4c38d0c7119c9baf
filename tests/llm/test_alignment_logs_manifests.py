"""Token alignment, chat logs and manifests against plain versions of what they compute.

All texts and chat turns below are invented for these tests.
"""

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import chat_log, jobs, merkle_manifest, token_alignment

ODD_TEXTS = [None, "", " ", "  ", "\n", "a ", "a\n", "\n\nb", "é" * 3000, "word " * 5000, "a▁b", "x <|endoftext|> </s>", "same", "same"]


def plain_alignment(texts, byte_level, piece_model):
    first = Tokenizer.from_buffer(byte_level)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    value, token = token_alignment.byte_values(), {i: t for t, i in first.get_vocab().items()}

    def ranges(parts):
        ends = np.cumsum([0, *map(len, parts)]).tolist()
        return list(zip(ends, ends[1:]))

    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        pieces = [second.id_to_piece(i) for i in b]
        a_parts = [bytes(value[c] for c in token[i]) for i in a]
        b_parts = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == f" {text}".encode():
            found.append(None)
            continue
        a_ranges, b_ranges = ranges(a_parts), ranges(b_parts)
        groups, start = [], 0
        for end in sorted({e for _, e in a_ranges} & {e for _, e in b_ranges}):
            inside = [",".join(str(i) for i, (s, e) in zip(ids, spans) if start <= s and e <= end) for ids, spans in ((a, a_ranges), (b, b_ranges))]
            groups.append("|".join(inside))
            start = end
        low = 0
        links = []
        for i, (s, e) in zip(a, a_ranges):
            while b_ranges[low][1] <= s:
                low += 1
            at = low
            while at < len(b) and b_ranges[at][0] < e:
                links.append((i, b[at]))
                at += 1
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
    counts = Counter(pair for doc in found if doc for pair in set(doc[3]))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [(*d[:3], len(d[3]), d[4], sum(counts[x] == most[x[0]] for x in d[3]), sum(counts[x] for x in d[3])) if d else (0, 0, 0, 0, "", 0, 0) for d in found]


@pytest.mark.parametrize("sent_pairs", [token_alignment.SENT_PAIRS, 0])
def test_alignment(spark, sent_pairs):
    random = np.random.default_rng(7)
    parts = ["a", "the", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "é", "😀", "𝄞", "▁", "\xa0", "'s", ".", "1", "\x00", "漢", " word", " Word", "\x1c"]
    texts = ODD_TEXTS + ["".join(random.choice(parts, random.integers(1, 14))) for _ in range(600)]
    files = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    rows = [(i, text, "clashes", 1) for i, text in enumerate(texts)]
    aligned = token_alignment.aligned_documents(spark.createDataFrame(rows, "doc_id bigint, text string, groups string, row int"), *files)
    scores = {r.row: (r.n_best, r.count_sum) for r in token_alignment.link_scores(aligned, sent_pairs).collect()}
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, *scores.get(r.row, (0, 0))) for r in aligned.collect()}
    assert found == dict(enumerate(plain_alignment(texts, *files)))
    assert token_alignment.link_scores(token_alignment.aligned_documents(spark.createDataFrame([], "doc_id bigint, text string"), *files)).count() == 0


def test_events_fold_into_messages(spark):
    events = [
        (1, 10, "a", "message", "user", "first words"),
        (1, 40, "a", "edit", None, "other words"),
        (1, 20, "b", "delta", "assistant", "wrong "),
        (1, 21, "b", "regenerate", "assistant", None),
        (1, 23, "b", "delta", "assistant", "right"),
        (1, 22, "b", "delta", "assistant", "all "),
        (1, 23, "b", "delta", "assistant", "right"),
        (1, 30, "c", "delta", None, None),
        (2, None, "a", "message", "system", "x" * 200_000),
        (None, 1, "a", "unheard of", None, "kept"),
    ]
    log = spark.createDataFrame([(*e, "clashes") for e in events], "conv_id bigint, seq bigint, message string, kind string, role string, text string, formatted string")
    found = sorted(map(tuple, chat_log.final_messages(log).select("conv_id", "message", "role", "text").collect()), key=str)
    assert found == sorted([(1, "a", "user", "other words"), (1, "b", "assistant", "all right"), (1, "c", None, ""), (2, "a", "system", "x" * 200_000), (None, "a", None, "kept")], key=str)
    assert chat_log.read_back(chat_log.formatted_turns(chat_log.final_messages(log.limit(0)))).count() == 0


def test_formatted_turns_are_read_back(spark):
    random = np.random.default_rng(8)
    parts = [*chat_log.CONTROL, "\\", "\\\\", "<", "[", "s>", "|turn|>", "<\\s>", "\n", "é😀", "word", ""]
    rows = [(int(c), i, str(i), str(random.choice(["user", "assistant", "a<|text|>b"])), "".join(random.choice(parts, 9))) for i, c in enumerate(random.integers(0, 40, 900))]
    turns = chat_log.formatted_turns(spark.createDataFrame(rows, "conv_id bigint, seq bigint, message string, role string, text string"))
    for row in turns.collect():
        inside = row.formatted[len(chat_log.TURN) : -len(chat_log.END)].replace(chat_log.TEXT, "", 1)
        assert not any(control in inside for control in chat_log.CONTROL)
    found = {r.conv_id: tuple(r)[1:] for r in chat_log.read_back(turns).collect()}
    for conv, (n, turns_digest, chars, loss_digest, _) in found.items():
        mine = [row for row in rows if row[0] == conv]
        loss = "".join(row[4] for row in mine if row[3] == "assistant")
        text = "".join(f"{row[3]}\n{row[4]}\n" for row in mine)
        assert (n, chars) == (len(mine), len(loss))
        assert turns_digest == hashlib.sha256(text.encode()).hexdigest() and loss_digest == hashlib.sha256(loss.encode()).hexdigest()
    assert found.keys() == {row[0] for row in rows}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_ways(nodes):
    """The root over ``nodes`` and the siblings on the way from each."""
    ways = [[] for _ in nodes]
    step = 1
    while len(nodes) > 1:
        for leaf, way in enumerate(ways):
            at = leaf // step
            run = nodes[at - at % 16 : at - at % 16 + 16]
            way.append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        step *= 16
    return nodes[0], ways


@pytest.mark.parametrize("levels", [2, 3, 4])
def test_proofs_lead_to_the_root(spark, levels):
    sizes = {None: 1, "a": 17, "b": 600, "é": 256, "z": 257, "": 16}
    rows = [(i, source, f"T{i % 400}") for source, size in sizes.items() for i in range(size)]
    rows += [(5, "b", "T5"), (5, "b", "T5"), (None, "b", None)]
    docs = spark.createDataFrame([(*row, "clashes", 1) for row in rows], "doc_id bigint, source string, text string, tree string, block int")
    changed = F.when(F.col("doc_id") % 5 == 0, merkle_manifest.leaf_digest([F.col("doc_id"), F.lower("text")]))
    found = merkle_manifest.document_proofs(docs, "source", "doc_id", ["doc_id", "text"], changed, levels)
    found = found.withColumn("folded", merkle_manifest.folded_root(F.coalesce("changed", "digest"), F.col("way"))).collect()

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    expected, subroots = [], []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((row for row in rows if row[1] == source), key=lambda row: (row[0] is not None, row[0]))
        leaves = [digest(field(i) + field(text)) for i, _, text in own]
        subroot, ways = plain_ways(leaves)
        subroots.append(subroot)
        expected += [(len(subroots) - 1, None if row[0] is None else str(row[0]), leaf, way) for row, leaf, way in zip(own, leaves, ways)]
    root, upper = plain_ways(subroots)
    expected = [(key, leaf, subroots[tree], root, way + upper[tree]) for tree, key, leaf, way in expected]
    assert sorted(((r.key, r.digest, r.subroot, r.root, [tuple(s) for s in r.way]) for r in found), key=str) == sorted(expected, key=str)
    assert all((r.folded == r.root) == (r.changed is None) for r in found)
    assert merkle_manifest.document_proofs(docs.limit(0), "source", "doc_id", ["doc_id", "text"], changed, levels).count() == 0


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_places_fill_a_block(levels):
    places = [merkle_manifest.place(levels, depth, i) for depth in range(levels) for i in range(16**depth)]
    assert sorted(places) == list(range(merkle_manifest.nodes_in(levels)))
