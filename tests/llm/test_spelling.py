"""Near words and their forms against a comparison of all pairs of made-up words."""

from __future__ import annotations

import random
from collections import Counter

from storepulse.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    longer, shorter = sorted((a, b), key=len, reverse=True)
    return len(longer) - len(shorter) == 1 and any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def all_pairs(counts: dict[str, int]):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    found = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        found.append((word, n, len(near[word]), form.get(word), counts.get(form.get(word)), root))
    return sorted(found)


def grouped(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return sorted(map(tuple, spelling.group_variants(words).collect()))


def test_equals_all_pairs(spark):
    """Two letters make many neighbours, doubled letters among them; one word is very long."""
    rng = random.Random(5)
    words = {"".join(rng.choices("aé", k=rng.randint(5, 8))) for _ in range(150)}
    words |= {"".join(rng.choices("abcdefgh", k=rng.randint(5, 7))) for _ in range(150)}
    words |= {"x" * 3000, "aaaaa", "aaaaaa", "zebra"}
    counts = {w: rng.choice([3, 3, 6, 12, 24, 50]) for w in sorted(words)}
    assert grouped(spark, counts) == all_pairs(counts)


def test_forms_are_followed_to_the_last(spark):
    chain = {"letter" + "abcdefgh"[:i] + "z" * (9 - i): 3 * 2 ** i for i in range(9)}
    found = grouped(spark, chain)
    assert found == all_pairs(chain)
    assert {r[-1] for r in found} == {"letterabcdefghz"}


def test_words_of_texts(spark):
    """Made-up rows: null and empty texts, a repeated row, capitals that are not folded, columns named like the result's."""
    texts = [None, "", "Hello HELLO it's", "helloÉ", "Hello HELLO it's", "×÷ÿÀb 12345", "HELLOé"] * 2
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    counts = Counter({"hello": 8, "×÷ÿÀb": 2, "helloÉ": 2, "helloé": 2})
    assert dict(map(tuple, spelling.count_words(docs, least_count=1).collect())) == counts
    assert spelling.spelling_variants(docs).collect()[0].asDict() == {
        "word": "hello", "n": 8, "n_near": 0, "form": None, "form_n": None, "root": "hello"}
    assert spelling.spelling_variants(docs.limit(0)).collect() == []
