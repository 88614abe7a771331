"""Suffix arrays against plain sorting, and repeated strings against a count of all strings of made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from storepulse.llm import suffix_dedup
from storepulse.llm.suffix_array import common_prefixes, suffix_array

LENGTH = suffix_dedup.LENGTH


def shared(a: list[int], b: list[int]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_suffixes_stand_in_order():
    rng = random.Random(1)
    for letters in (1, 2, 3, 20) * 40:
        text = [rng.randint(1, letters) for _ in range(rng.randint(0, 60))] * rng.randint(1, 3) + [0]
        order = suffix_array(np.array(text))
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        assert order.tolist() == expected
        assert common_prefixes(np.array(text), order)[1:].tolist() == [
            shared(text[a:], text[b:]) for a, b in zip(expected, expected[1:])]


def plainly_cut(texts: list[str | None]) -> list[tuple[int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + LENGTH] for t in data for i in range(len(t) - LENGTH + 1))
    found = []
    for t in data:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - LENGTH + 1):
            if counts[t[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = True
        found.append((len(t), int((gone[1:] < gone[:-1]).sum()), bytes(b for b, g in zip(t, gone) if not g)))
    return found


def made_up_texts() -> list[str | None]:
    """Nulls, exact copies, periodic texts, and passages just long enough, one byte too short, and in many texts."""
    rng = random.Random(2)

    def letters(n):
        return "".join(rng.choices("abcdefgh é", k=n))

    exact, short, notice = ("".join(rng.choices("xyz", k=n)) for n in (LENGTH, LENGTH - 1, 700))
    texts = [None, None, "", "short", letters(900), "a" * 1000, "ab" * 300, "é" * 199]
    texts += [letters(300) + "<" + exact + ">" + letters(50), exact, letters(10) + "(" + short + ")", "[" + short + "]"]
    texts += [letters(rng.randint(0, 500)) + notice + letters(rng.randint(0, 500)) for _ in range(12)]
    return texts + [texts[4]]


@pytest.mark.parametrize("crowded", [suffix_dedup.CROWDED, 1])
def test_equals_a_count_of_all_strings(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    texts = made_up_texts()
    # Repeated keys and null ones; the other columns are named like those of the operator.
    keys = [None, None, *(i // 2 for i in range(len(texts) - 2))]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in zip(keys, texts)],
                                 "doc_id long, text string, a int, spans string").repartition(3)
    found = [(repr(r.doc_id), r.n_bytes, r.n_spans, bytes(r.kept))
             for r in suffix_dedup.remove_repeated_strings(docs).collect()]
    assert sorted(found) == sorted((repr(k), *row) for k, row in zip(keys, plainly_cut(texts)))


def test_long_texts_are_searched_whole(spark, monkeypatch):
    """A text of several pieces, with a repeated passage across the end of one."""
    monkeypatch.setattr(suffix_dedup, "_PIECE", 2000)
    rng = random.Random(3)
    passage = "".join(rng.choices("xyz", k=600))
    long = "".join(rng.choices("abcdefgh", k=1700)) + passage + "".join(rng.choices("abcdefgh", k=5000))
    places = [int(p) + i for _, start, further, _, _ in suffix_dedup.runs([long.encode()])
              for p, f in zip(start, further) for i in range(f + 1)]
    assert sorted(places) == list(range(len(long) - LENGTH + 1))


def test_an_empty_table_gives_no_rows(spark):
    assert suffix_dedup.remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
