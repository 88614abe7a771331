"""Near copies, repeated passages and benchmark passages against brute force on small made-up texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from storepulse.llm import decontamination, quality_rules, simhash, span_dedup


def sentence(rng: random.Random, words: int = 10) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words)).capitalize() + "."


def text(rng: random.Random, sentences: int = 12) -> str:
    return " ".join(sentence(rng) for _ in range(sentences))


def differing_bits(a: int, b: int) -> int:
    return ((a ^ b) % (1 << simhash.BITS)).bit_count()


def test_some_table_leaves_out_any_three_bits():
    masks = simhash.covering_masks()
    finer = simhash.finer_masks(masks[0])
    for bits in combinations(range(simhash.BITS), 3):
        gone = sum(1 << b for b in bits)
        assert any(m & gone == 0 for m in masks)
        assert masks[0] & gone or any(m & gone == 0 for m in finer)


def test_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 4)  # so that full cells are dealt out again
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for v in values for _ in range(8)]
    values += [v ^ 1 << 63 ^ 1 << b for b, v in enumerate(values[:40])]
    values = np.array(values, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in set(values)], "fingerprint long")
    pairs = [(r.src, r.dst) for r in simhash.near_fingerprints(frame).collect()]
    parent = {v: v for v in values}

    def root(v, links):
        while links[v] != v:
            v = links[v]
        return v

    expected = dict(parent)
    for a, b in combinations(set(values), 2):
        if differing_bits(a, b) <= 3:
            expected[root(a, expected)] = root(b, expected)
    for a, b in pairs:
        assert 0 < differing_bits(a, b) <= 3
        parent[root(a, parent)] = root(b, parent)
    groups = [{}, {}]
    for found, links in zip(groups, (parent, expected)):
        for v in set(values):
            found.setdefault(root(v, links), set()).add(v)
    assert sorted(map(sorted, groups[0].values())) == sorted(map(sorted, groups[1].values()))


def test_near_copies_go_and_others_stay(spark):
    rng = random.Random(5)
    first, other = text(rng, 60), text(rng, 60)
    rows = [(7, first, "a"), (9, first.upper(), "b"), (8, first.replace("  ", " ") + " x", None), (1, other, None),
            (2, None, None), (3, "", None), (4, " \n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == {7, 1, 2}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passage_stays_once(spark):
    rng = random.Random(7)
    passage = text(rng, 8)
    rows = [(i, f"{text(rng)} {passage} {text(rng)}", i) for i in range(5)]
    rows += [(10, None, 1), (11, "", 1), (12, text(rng), 1), (13, "Yes. No. Yes. No.", 1), (14, "Yes. No. Yes. No.", 1)]
    cleaned = span_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string, first int"))
    found = {r.doc_id: r for r in cleaned.collect()}
    assert [passage in found[i].text for i in range(5)] == [True, False, False, False, False]
    for i in range(1, 5):
        before, after = rows[i][1].split(passage)
        assert found[i].text.startswith(before.strip()) and found[i].text.endswith(after.strip())
        assert found[i].removed_sentences == 8
    for i in (0, 10, 11, 12, 13, 14):
        assert (found[i].text, found[i].removed_sentences) == (dict((r[0], r[1]) for r in rows)[i], 0)


def test_passage_inside_longer_sentences_is_found_at_any_offset():
    rng = random.Random(13)
    for offset in range(1, 25):
        passage, *around = (sentence(rng, n)[:-1].lower() for n in (50, 30, 30, offset, 30))
        first, second = (" ".join((before, passage, after)) for before, after in (around[:2], around[2:]))
        shared = set(span_dedup.span_hashes(first)[0].tolist())
        hashes, counts = span_dedup.span_hashes(second)
        spans = [(i, n) for i, (h, n) in enumerate(zip(hashes.tolist(), counts.tolist())) if h in shared]
        left, _ = span_dedup.cut(second, spans)
        assert len(left.split()) <= len(second.split()) - 20
        assert left.startswith(around[2]) and left.endswith(around[3])


def test_passages_without_spaces_are_found():
    rng = random.Random(17)
    # Random characters, made up for the test: Chinese, Thai with marks, and Khmer with stacked letters.
    for letters, length in ((list(map(chr, range(0x4E00, 0x5200))), 100),
                            ([chr(c) + m for c in range(0xE01, 0xE2F) for m in ("", "\u0e34", "\u0e38")], 150),
                            ([chr(c) + m for c in range(0x1780, 0x17A3) for m in ("", "\u17b7", "\u17d2\u1780")], 150)):
        passage, *around = ("".join(rng.choices(letters, k=n)) for n in (length, 40, 33, 35, 47))
        first, second = (before + passage + after for before, after in (around[:2], around[2:]))
        shared = set(span_dedup.span_hashes(first)[0].tolist())
        hashes, counts = span_dedup.span_hashes(second)
        left, _ = span_dedup.cut(second, [(i, n) for i, (h, n) in enumerate(zip(hashes.tolist(), counts.tolist()))
                                          if h in shared])
        assert len(left) < len(second) - len(passage) / 2
        assert left.startswith(around[2]) and left.endswith(around[3])
    assert len(list(span_dedup.sentences("\u4f60\u597d\u3002\u518d\u89c1\uff01"))) == 2


def test_rows_that_share_a_key_are_decided_on_their_own(spark):
    rng = random.Random(19)
    same, other, third = text(rng, 60), text(rng, 60), text(rng, 60)
    docs = spark.createDataFrame([(1, same), (1, same), (1, other), (2, same), (3, other), (4, third), (4, "few words")],
                                 "doc_id long, text string")
    kept = [(1, same), (1, other), (4, third), (4, "few words")]
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == sorted(kept)
    cleaned = span_dedup.remove_repeated_spans(docs).where("removed_sentences = 0").select("doc_id", "text").collect()
    assert sorted(map(tuple, cleaned)) == sorted(kept)
    good = quality_rules.drop_low_quality(docs, docs.select("doc_id").limit(0)).where("doc_id = 4").collect()
    assert [r.text for r in good] == [third]


def test_benchmark_passages_and_their_places(spark):
    rng = random.Random(11)
    item, short = text(rng, 2), "Only four words here"
    rows = [(1, f"Before that {item.upper()} after"), (2, f"well, only FOUR words-here then"), (3, text(rng)), (4, None),
            (5, " ".join(item.split()[3:14])), (6, " ".join(item.split()[:9]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (1, item), (None, None), (2, short), (3, "...")], "item_id long, text string")
    for words in (5, 10_000):  # in several blocks and in one
        found = decontamination.find_benchmark_matches(docs, items, block_words=words)
        got = {r.doc_id: [tuple(m) for m in r.found.matches] for r in found.collect()}
        assert got == {1: [("1", 2, 20)], 2: [("2", 1, 4)], 3: [], 4: [], 5: [("1", 0, 11)], 6: []}
        hit = found.select("doc_id", decontamination.covered_words(found["found.matches"]).alias("n")).collect()
        assert {r.doc_id: r.n for r in hit} == {1: 20, 2: 4, 3: 0, 4: 0, 5: 11, 6: 0}
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == len(rows)


def test_suffixes_find_every_occurrence():
    rng = np.random.default_rng(1)
    words = [bytes([c]) for c in b"abc"]
    items = [(str(i), [words[c] for c in rng.integers(0, 3, n)]) for i, n in enumerate((4, 5, 9, 2))]
    suffixes = decontamination.Suffixes(items, window=4)
    content = [words[c] for c in rng.integers(0, 3, 400)]
    numbers = np.array([suffixes.number[w] for w in content])
    covered = {(item, p) for at, length, item in suffixes.matches(numbers) for p in range(at, at + length)}
    expected = set()
    for i, (_, item) in enumerate(items):
        for s in range(max(1, len(item) - 3)):
            window = item[s:s + 4]
            for at in range(len(content) - len(window) + 1):
                if content[at:at + len(window)] == window:
                    expected |= {(i, p) for p in range(at, at + len(window))}
    assert covered == expected
