"""Corpus operators against brute-force versions on small invented rows."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paddock.llm import decontaminate, language, passages, personal, quality, secrets, similar, tokens, toxicity, warc

SCHEMA = "doc_id long, text string"
WORDS = "the river runs past nine old mills and a stone bridge where herons wait for small fish in cold green water".split()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, a shared passage and odd cases."""
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ".", ",", "\n"]) for _ in range(n))
    out = [text(draw.choice([3, 8, 60, 150])) for _ in range(50)]
    passage = text(40)
    for i in range(12):
        words = out[i].split(" ")
        words[len(words) // 2] = "changed"
        out += [" ".join(words), out[i], text(30) + ". " + passage + ". " + text(30)]
    out += [None, "", " \n ", "é" * 5, "word", "Word", "x" * 3000, "# * $ % | < >" * 9, "ÉTÉ 漢字 🎉 " * 30]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_components_match_all_pairs(docs, rows):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(t))
        sets[i] = {tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.near_duplicates(docs).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}


def test_contamination_matches_window_search(spark, docs, rows):
    items = [(1, rows[2][1]), (2, rows[52][1]), (3, "stone bridge where"), (4, None), (5, "")]
    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = {}
    for i, t in items:
        w = pattern.findall(lowered(t))
        for a in range(len(w) - min(13, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[a : a + 13]), set()).add(str(i))
    expected = {}
    for i, t in rows:
        w, hit, found = pattern.findall(lowered(t)), set(), set()
        for window, ids in windows.items():
            for a in range(len(w) - len(window) + 1):
                if tuple(w[a : a + len(window)]) == window:
                    hit.update(range(a, a + len(window)))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[i] = (len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w))
    got = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r[0]: tuple(r)[1:6] for r in got.collect()} == expected
    with_near = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string"), slop=1)
    assert {r[0]: tuple(r)[1:6] for r in with_near.collect()} == expected


def test_items_with_a_word_added_are_near(spark):
    docs = spark.createDataFrame([(1, "so a b c x d e on"), (2, "a b c d e"), (3, "e d c b a")], SCHEMA)
    items = spark.createDataFrame([("i", "a b c d e")], "item_id string, text string")
    got = decontaminate.contamination(docs, items, slop=1).collect()
    assert {r.doc_id: (r.n_items, r.n_near) for r in got} == {1: (0, 1), 2: (1, 0), 3: (0, 0)}


def test_near_phrases_allow_shifted_words(spark):
    docs = spark.createDataFrame([(1, "a b c x d e"), (2, "a b c d e")], SCHEMA)
    items = spark.createDataFrame([("i", "a b c d e")], "item_id string, text string")
    found = decontaminate.find_items(decontaminate.build_index(docs), items, slop=1).collect()
    assert sorted(r.exact for r in found) == [False, True]


def test_quality_counts(docs, rows):
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, t in rows:
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = Counter(tuple(w[a : a + 8]) for a in range(len(w) - 7))
        hit = {k for a in range(len(w) - 7) if windows[tuple(w[a : a + 8])] > 1 for k in range(a, a + 8)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        counts = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(hit))
        assert tuple(got[i])[1:6] == counts
        assert got[i].base_failed == (len(w) < 20 or 100 * len(hit) > 30 * len(w))
        assert not (got[i].base_failed and got[i].kept)


def test_rule_order_keeps_the_verdict(docs):
    kept = lambda rules: {r.doc_id: r.kept for r in quality.judge(docs, rules).collect()}
    assert kept(quality.RULES) == kept(quality.RULES[::-1])


def test_repeats_stay_in_the_first_document(spark):
    line = "one long line of words that stands in several of these documents"
    docs = spark.createDataFrame([(1, "Start. " + line), (2, line.upper() + "\nnew end"), (3, None), (4, line + "\n" + line)], SCHEMA)
    got = {r.doc_id: r for r in passages.without_repeats(docs).collect()}
    assert [got[i].text for i in (1, 2, 3)] == ["Start. " + line, "\nnew end", None]
    assert got[4].n_removed == 2 and got[4].repeats_of == [1]
    assert tuple(got[2].removed[0])[:2] == (0, len(line))


def test_short_lines_of_a_repeated_passage_go_too(spark):
    passage = "Wash the rice.\nBoil it.\nAdd salt and a little oil.\nStir.\nServe it hot."
    texts = ["Rice. " + passage + "\nEnjoy.", "Another recipe\n" + passage + "\nStir.", "Stir.\nServe it hot.", "No.\n" * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = {r.doc_id: r for r in passages.without_repeats(docs).collect()}
    assert [got[i].text for i in (0, 2)] == [texts[0], texts[2]]
    assert got[1].text.split() == ["Another", "recipe", "Stir."] and got[1].n_removed == 5 and got[1].repeats_of == [0]
    assert got[3].text.split() == ["No."] * 8


def test_secrets_known_and_random(spark):
    # Credentials made up for this test.
    texts = ['é password = "hunter2hunter2" end', "AKIA" + "Q1" * 8, "0f" * 20, "short token=abc", None, "7hG4kPz9QmX2vBt8LwR5nYc3JdF6sKa1" * 1]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    assert got[0] == [(2, 0, 28)] and got[1] == [(0, 1, 20)] and got[2] == [(0, 2, 40)] and got[3] == got[4] == []
    assert got[5] == [(0, 3, 32)]
    assert secrets.redact(spark.createDataFrame([(0, texts[0])], SCHEMA)).first().text == 'é <secret>" end'


def test_the_scan_for_secrets_needs_little_memory_for_large_batches():
    text = " ".join(WORDS) * 20
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(4000)), "text": [text] * 4000})
    tracemalloc.start()
    try:
        assert sum(found.num_rows for found in secrets._scan([batch])) == 4000
        assert tracemalloc.get_traced_memory()[1] < 10 * batch.nbytes
    finally:
        tracemalloc.stop()


def test_random_keys_without_digits_are_secrets(spark):
    # The key is made up for this test.
    texts = ["key qWmZrTbXkLpVnHsYdGfJcRtQ end", "Donaudampfschifffahrtsgesellschaft", "call getElementsByTagNameAndClass here"]
    frame = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    assert {r.doc_id: r.text for r in secrets.redact(frame).collect()} == {0: "key <secret> end", 1: texts[1], 2: texts[2]}


def test_exact_personal_spans():
    # Contact and card details made up for this test.
    text = "a@b.c@d.e x.y@mail.example.org, 10.0.0.1.5 300.1.1.1, 4111 1111 1111 1111 +1 (555) 010-9999."
    found = [(personal.KINDS[k], text[a:b]) for k, a, b in personal.exact_spans(text)]
    assert found == [
        ("email", "a@b.c"), ("email", "x.y@mail.example.org"), ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]


def test_archives_round_trip_and_salvage(spark):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (3, None, None)], "page_id long, url string, html string")
    path = warc.scratch_path(spark, "test-archives")
    warc.write_archives(pages, path)
    got = {r.page_id: (r.record_type, r.payload_bytes, r.refers_to) for r in warc.read_archives(spark, path).collect()}
    assert got == {"1": ("revisit", 4, "2"), "2": ("response", 4, None), "3": ("response", 0, None)}
    # Deliberately damaged: one byte inside the second record.
    members = [warc._record(i, "u", b"payload %d" % i, None) for i in range(3)]
    broken = bytearray(b"".join(members))
    broken[len(members[0]) + 40] ^= 255
    found = list(warc.salvage(bytes(broken)))
    assert [r.get("page_id") for r in found] == ["0", None, "2"]
    assert (found[1]["offset"], found[1]["length"]) == (len(members[0]), len(members[1]))


def test_archives_keep_odd_pages(spark):
    # Pages made up for this test: long addresses and texts, repeated rows, nulls, a column too many.
    rows = [(1, "https://x.example/" + "a" * 300_000, "one", 1), (2, None, "long " * 100_000, 2), (3, "u", None, 3), (3, "u", None, 3), (None, "u", "lost id", 4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, gap int")
    path = warc.scratch_path(spark, "odd-archives")
    warc.write_archives(pages, path)
    found = warc.read_archives(spark, path).collect()
    assert sorted((r.page_id or "", r.payload_bytes) for r in found) == [("", 7), ("1", 3), ("2", 500_000), ("3", 0), ("3", 0)]
    assert {r.page_id: r.url for r in found}["1"] == rows[0][1] and all(r.gap is None for r in found)
    warc.write_archives(pages.limit(0), path + "-empty")
    assert warc.read_archives(spark, path + "-empty").count() == 0


def test_texts_without_letters_have_no_language(spark):
    samples = {"aa": "some ordinary words of one language", "bb": "outras palavras, doutra lingua"}
    frame = spark.createDataFrame([(1, "🎉 😀!"), (2, "12 + 3"), (3, "𠀀𠀁")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(frame, language.Parser.learn(samples)).collect()}
    assert found[1] == found[2] == language.UNKNOWN != found[3]


def test_every_drawn_text_adds_to_a_language(spark):
    texts = [f"{chr(97 + i)}{i:02d} " * (5 if i % 2 else 2000) for i in range(20)]
    rows = [(i, t, "aa") for i, t in enumerate(texts)]
    sample = language.labelled_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))["aa"]
    learned = [t for i, t in enumerate(texts) if t[:4] in sample]
    assert len(sample) <= language.SAMPLE_CHARS and len(learned) > 10 and all(t in sample for t in learned if len(t) < 100)


def test_tokens_restore_every_text(docs, rows):
    got = {r.doc_id: r for r in tokens.encode(docs, tokens.Vocabulary.load(tokens.default_model())).collect()}
    assert all(r.restored for r in got.values()) and len(got) == len(rows)
    assert got[dict((t, i) for i, t in rows)[""]].n_tokens == 0


def test_words_of_any_length_are_cut_as_a_plain_search_cuts_them():
    vocabulary = tokens.Vocabulary.load(tokens.default_model())
    pieces = {vocabulary.text[i]: (s, i) for i, s in zip(vocabulary.ids.tolist(), vocabulary.scores.tolist())}
    longest = int(vocabulary.lengths.max())

    def plain(word):
        best = [(0.0, [])]
        for e in range(1, len(word) + 1):
            ways = [(best[e - 1][0] + tokens._BYTE_SCORE, best[e - 1][1] + [int(vocabulary.bytes_[word[e - 1]])])]
            for k in range(1, min(e, longest) + 1):
                if word[e - k : e] in pieces:
                    score, i = pieces[word[e - k : e]]
                    ways.append((best[e - k][0] + score, best[e - k][1] + [i]))
            best.append(max(ways, key=lambda way: way[0]))
        return best[-1][1]

    draw = random.Random(2)
    words = ["".join(draw.choice("etaoinshrdlu") for _ in range(n)) for n in (5, 40, 255, 256, 800)] + ["漢字かな交じり文" * 40, "a" * 1000]
    for word in words:
        [piece] = tokens.pieces(pa.array([word]))
        assert vocabulary.encode(piece)[0].tolist() == plain(b" " + word.encode())


def test_languages_and_toxicity_of_held_out_texts(spark):
    draw = random.Random(3)
    vocabulary = {"aa": ["tolo", "misa", "rupe", "kalo"], "bb": ["shrind", "growth", "plunk", "wharf"]}
    docs, labels = [], []
    for i in range(400):
        lang, toxic = draw.choice(["aa", "bb"]), int(i % 4 == 0)
        words = [draw.choice(vocabulary[lang]) + str(draw.randrange(9)) for _ in range(60)]
        docs.append((i, " ".join(words if not toxic else [w for x in words for w in (x, draw.choice(["vilest", "x"]))]), lang))
        labels.append((i, toxic))
    docs.append((400, None, None))
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    parser = language.Parser.learn(language.labelled_samples(frame))
    found = {r.doc_id: r.lang_pred for r in language.identify(frame, parser).collect()}
    assert found[400] == language.UNKNOWN and all(found[i] == lang for i, _, lang in docs[:400])
    scored = toxicity.score(frame, toxicity.learn(frame, spark.createDataFrame(labels, "doc_id long, toxic int")))
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(t) for i, t in labels]) > 0.95


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (similar.near_duplicates(empty), quality.judge(empty), passages.without_repeats(empty), secrets.find_secrets(empty), personal.find_personal(empty, personal.train_tagger([]))):
        assert result.count() == 0


def test_filter_keeps_what_the_verdict_keeps(spark, docs):
    extra = docs.selectExpr("doc_id", "text", "-doc_id as kept", "'x' as n_words")
    good = {r.doc_id: r for r in quality.only_good(extra).collect()}
    verdicts = {r.doc_id: r.kept for r in quality.judge(docs).collect()}
    assert set(good) == {i for i, kept in verdicts.items() if kept} and 0 < len(good) < len(verdicts)
    assert all(r.kept == -i and r.n_words == "x" for i, r in good.items())
    assert quality.only_good(extra.where("false")).count() == 0


def test_cheap_rules_that_reject_come_first():
    few, windows = quality.BASE_RULES
    symbols = next(r for r in quality.RULES if r.name == "many_symbols")
    sample = ["word"] * 5 + [" ".join(f"w{i}" for i in range(50))] * 5 + ["one two three four five six seven eight " * 9] * 4
    assert [r.name for r in quality.ordered_rules(sample, [symbols, windows, few])] == ["few_words", "repeated_windows", "many_symbols"]


def test_rejected_texts_are_not_counted_again():
    counted = []
    late = quality.Rule("late", lambda t: counted.append(t.piece.rows) or np.zeros(t.piece.rows, bool))
    (piece,) = quality.pieces(pa.array(["too short"] * 7 + ["word " * 30] * 2))
    assert quality.cascade(quality.Texts.of(piece), [quality.BASE_RULES[0], late]).tolist() == [0] * 7 + [-1] * 2
    assert counted == [2]


def test_few_pairs_of_changed_copies_are_compared(spark, monkeypatch):
    # Made-up text of 200 words; each copy has up to 11 words changed, some of them as in other copies.
    draw = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(120):
        words = list(base)
        for at in draw.sample(range(200), i % 12):
            words[at] = draw.choice(WORDS)
        texts.append(" ".join(words))
    verified, compared = similar._verified, []

    def counted(pairs, sets):
        compared.append(pairs.count())
        return verified(pairs, sets)

    monkeypatch.setattr(similar, "_verified", counted)
    monkeypatch.setattr(similar, "FREQUENT", 1)  # as in a large corpus, of which these copies are a tiny share
    got = {r.doc_id: r.component_id for r in similar.near_duplicates(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    shingles = [{tuple(t.split()[a : a + 5]) for a in range(196)} for t in texts]
    known = list(range(len(texts)))
    for a in known.copy():
        for b in range(a):
            if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b]) and known[a] != known[b]:
                low, high = sorted((known[a], known[b]))
                known = [low if k == high else k for k in known]
    assert got == dict(enumerate(known))
    assert len(set(known)) > 50
    assert compared[-1] < 2 * len(texts)
