"""Line removal, token alignment and prefix trees against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest

from paddock.llm import alignment, lines, prefixes

SCHEMA = "doc_id long, text string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_lines_stay_in_the_first_document(spark):
    # Made-up lines; the first is short enough to stay everywhere.
    pool = ["short", "a line of some length", "\t A line of SOME length ", "another line, not short", "ÉTÉ and winter again", "é" * 9, ""]
    rows = [(i, "\n".join(pool[(i * k) % len(pool)] + ("" if k % 5 else f" {i}") for k in range(1, 150))) for i in range(30)]
    rows += [(30, None), (31, ""), (32, "\n".join(["one of very many lines"] * 200 + ["end"])), (33, "one of very many lines"), (-4, "another line, not short")]
    key = lambda line: lowered(line.strip(" \t\n\x0b\f\r"))
    first = {}
    for i, text in sorted(rows):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    expected = {}
    for i, text in rows:
        split = (text or "").split("\n")
        kept = [x for x in split if len(key(x)) < lines.LEAST_CHARS or first[key(x)] == i]
        expected[i] = (len(split), len(split) - len(kept), "\n".join(kept))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = lines.apply_bitmaps(docs, lines.keep_bitmaps(docs))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got.collect()} == expected


@pytest.mark.parametrize("frequent", [1, 1000])
def test_frequent_lines_give_the_same_result(spark, monkeypatch, frequent):
    monkeypatch.setattr(lines, "FREQUENT", frequent)
    docs = spark.createDataFrame([(i, f"the line that all have\nthe line of pair {i // 2}\nown line {i:05d}") for i in range(40)], SCHEMA)
    got = lines.repeated_lines(docs).groupBy("line").count().collect()
    assert {r.line: r["count"] for r in got} == {0: 39, 1: 20}


def test_tokens_are_linked_where_both_end(spark):
    # Texts made up for this test, some with the names of special tokens.
    texts = ["The river runs.", "der Fluß fließt 漢字 🎉", "a  b\n\n c", "<|endoftext|> </s> <s>", "", None, "word " * 50, "x" * 5000, " ", "The river runs."]
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = alignment.Tokenizers.load(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    encoders = tokenizers.open()
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b, groups, pairs = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model"), {}, Counter()
    for i, text in enumerate(texts):
        groups[i] = []
        if text:
            left, right = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            n, m, mine, other = 0, 0, [], []
            while left or right:  # take from the side that is behind
                side, ids, to = (0, left, mine) if n <= m else (1, right, other)
                to.append(ids.pop(0))
                size = len(encoders.bytes_[side][to[-1]])
                n, m = (n + size, m) if side == 0 else (n, m + size)
                if n == m:
                    groups[i].append((mine, other))
                    pairs[mine[-1], other[-1]] += 1
                    mine, other = [], []
    best = lambda b: max(n for pair, n in pairs.items() if pair[1] == b)
    for r in alignment.align(spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(3), tokenizers).collect():
        g = groups[r.doc_id]
        links = [(mine[-1], other[-1]) for mine, other in g]
        text = ";".join(",".join(map(str, mine)) + "|" + ",".join(map(str, other)) for mine, other in g)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(x[0]) for x in g), sum(len(x[1]) for x in g), len(g), len(g))
        assert (r.n_best, r.count_sum) == (sum(pairs[x] == best(x[1]) for x in links), sum(pairs[x] for x in links))
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if g else "")


@pytest.mark.parametrize("block", [3, 10_000])
def test_every_beginning_is_a_node(spark, block):
    # Chats made up for this test: copies, beginnings of others, some without role or text.
    chats = {i: [("user", "hello"), ("bot", f"answer {i % 3}"), ("user", "why" * (i % 4)), (None, "end")][: i % 5] for i in range(2, 60)}
    chats |= {100 + i: chats[9] for i in range(30)} | {200: [(None, None)], 201: [("", "")]}
    members, children = defaultdict(list), Counter()
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple((r or "", t or "") for r, t in turns[:d])].append(c)
    children.update(k[:-1] for k in members if k)
    leaves, saved, ends = Counter(), Counter(), defaultdict(list)
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += children[k] == 0
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1]) if k else 0
    for c, turns in chats.items():
        ends[tuple((r or "", t or "") for r, t in turns)].append(c)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    expected = sorted((min(m), len(k), min(members[k[:-1]]) if k else None, len(m), children[k], leaves[k], saved[k], digest(ends[k])) for k, m in members.items())

    rows = [(c, turn, *t) for c, turns in chats.items() for turn, t in enumerate(turns)] + [(None, 1, "user", "lost")]
    found = prefixes.sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4))
    silent = spark.createDataFrame([(c,) for c, turns in chats.items() if not turns], "conv_id long").join(found.limit(1).select("turns"))
    everyone = found.unionByName(silent.selectExpr("conv_id", "slice(turns, 1, 0) as turns"))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block)
    try:
        assert sorted(map(tuple, prefixes.prefix_tree(everyone).collect())) == expected
        assert prefixes.prefix_tree(everyone.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
