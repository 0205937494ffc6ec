"""The trained tagger of personal data on made-up texts it has not seen."""

from __future__ import annotations

import random

from paddock.llm import personal


def card(draw):
    digits = "4" + "".join(str(draw.randrange(10)) for _ in range(14))
    return next(digits + str(c) for c in range(10) if personal._luhn(digits + str(c)))


def made_up_texts(draw, n, written):
    """Invented people's data between ordinary words and plain numbers."""
    words = "call me about the order of last week or write to our office when it rains".split()
    kinds = [
        lambda: (f"{draw.choice(words)}{draw.randrange(99)}@mail{draw.randrange(99)}.example", lambda s: s.replace("@", " @ ")),
        lambda: (".".join(str(draw.randrange(256)) for _ in range(4)), lambda s: s.replace(".", "-")),
        lambda: (card(draw), lambda s: ".".join(s[a : a + 4] for a in range(0, 16, 4))),
        lambda: ("+49 " + "".join(str(draw.randrange(10)) for _ in range(9)), lambda s: "00" + s[1:]),
    ]
    for _ in range(n):
        kind = draw.randrange(4)
        span, rewrite = kinds[kind]()
        span = rewrite(span) if written else span
        before = " ".join(draw.choice([*words, str(draw.randrange(5000))]) for _ in range(12)) + " "
        yield before + span + " " + " ".join(draw.choice(words) for _ in range(8)), (kind, len(before), len(before) + len(span))


def test_rewritten_spans_of_unseen_texts_are_found():
    draw = random.Random(8)
    tagger = personal.train_tagger([t for t, _ in made_up_texts(draw, 3000, False)])
    unseen = list(made_up_texts(draw, 300, True))
    found = personal.tagged_spans([t for t, _ in unseen], tagger)
    right = sum(span in spans for spans, (_, span) in zip(found, unseen))
    assert right >= 0.8 * len(unseen) and right >= 0.9 * sum(map(len, found))


def test_nothing_learned_adds_nothing():
    assert personal.train_tagger([]) is None and personal.train_tagger(["only 12 plain 345 numbers"]) is None
    assert personal.tagged_spans(["call 0049 123456789"], None) == [[]]


def test_digits_have_to_fit_the_kind():
    assert personal.well_formed(2, "4111.1111.1111.1111") and not personal.well_formed(2, "4111.1111")
    assert personal.well_formed(1, "10-0-0-255") and not personal.well_formed(1, "10-0-0-256")
    assert personal.well_formed(3, "0049 123456789") and not personal.well_formed(3, "12345678901")
    assert personal.well_formed(0, "a @ b.example") and not personal.well_formed(0, "@ b.example")
