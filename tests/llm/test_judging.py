"""Quality rules, URL rules, languages, the compression classifier and resharding on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from storepulse.llm import compression_classifier, language_id, quality_rules, resharding, url_rules

# Invented words that stand for two languages and for junk.
NORTH = ["skov", "fjeld", "hval", "regn", "vinter", "snestorm", "hytte", "brygge"]
SOUTH = ["arena", "palmera", "cielo", "montana", "ribera", "sombra", "camino", "ventana"]


def prose(rng: random.Random, words: list[str], count: int = 60) -> str:
    return " ".join(rng.choice(words) + rng.choice(["", "", "er", "as"]) for _ in range(count))


def test_statistics_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "one", "a b c d e f g h a b c d e f g h", "x " * 30, "#a# $5 |\n|\n|\nz\n z", "é ü\u00a0ß"]
    texts += [" ".join(rng.choices("ab", k=n)) for n in (7, 8, 9, 40, 90)] + [prose(rng, NORTH, 3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules.text_statistics(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_text_unlike_the_trusted_is_dropped(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, NORTH)) for i in range(60)]
    rows += [(100 + i, " ".join(f"{w}###" for w in prose(rng, NORTH).split())) for i in range(30)]
    rows += [(200, None), (None, "few words"), (201, "few words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(40)] + [(None,)], "doc_id long")
    kept = [r.doc_id for r in quality_rules.drop_low_quality(docs, trusted).collect()]
    assert set(kept) == {*range(60), None}
    assert quality_rules.judge_quality(docs, trusted.limit(0)).where("kept").count() == 90


def test_scores_match_a_plain_count(spark):
    rng = random.Random(3)
    ordered = [" ".join((NORTH * 8)[rng.randint(0, 7):][:30 + i % 9]) for i in range(60)]
    mixed = [" ".join(rng.sample(text.split(), len(text.split()))) for text in ordered]
    texts = ordered + mixed
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)], "doc_id long")
    scores = {r.doc_id: r.score for r in quality_rules.judge_quality(docs, trusted).collect()}

    def grams(text):
        words = text.split()
        return words + list(zip(words, words[1:], strict=False))

    everywhere = Counter(g for text in texts for g in grams(text))
    target = Counter(g for text in ordered[::2] for g in grams(text))
    share, smoothing = target.total() / everywhere.total(), quality_rules.SMOOTHING
    for i, text in enumerate(texts):
        ratios = [np.log((target[g] + smoothing) / (everywhere[g] * share + smoothing)) for g in grams(text)]
        assert abs(scores[i] - np.mean(ratios)) < 1e-9
    assert all(scores[i] > scores[i + 60] for i in range(60))  # the same words in another order


def test_buckets_grow_with_the_corpus():
    counts = [quality_rules.bucket_count(10 ** n) for n in range(15)]
    assert counts[0] == 1 << 16 and counts == sorted(counts) and counts[14] > 1000 * counts[0]


def test_longest_rule_decides(spark):
    rng = random.Random(4)
    hosts = [".".join(rng.choices(["a", "b", "a-b", "c"], k=rng.randint(1, 4))) for _ in range(200)]
    rules = {(rng.choice(hosts), rng.choice(["/", "/x", "/x/y", ""])): rng.choice(["allow", "block"]) for _ in range(60)}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [f"http://{rng.choice(hosts).upper()}{rng.choice(['', '/', '/x', '/x/y?q', '#k', '/xx'])}" for _ in range(900)]
    urls += [None, "nothing", "x://"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls)
    for row in got:
        found = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_languages_and_their_spans(spark):
    rng = random.Random(6)
    known = [(i, prose(rng, words), lang) for i in range(40) for words, lang in ((NORTH, "north"), (SOUTH, "south"))]
    model = language_id.fit_languages(spark.createDataFrame(known + [(1, None, "x"), (2, "y", None)],
                                                            "doc_id long, text string, lang string"))
    mixed = prose(rng, NORTH, 30) + ". " + prose(rng, SOUTH, 50)
    rows = [(1, prose(rng, NORTH)), (2, prose(rng, SOUTH)), (3, mixed), (4, None), (5, "12 ... 3"), (6, "")]
    got = {r.doc_id: r for r in language_id.identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["north", "south", "south", "und", "und", "und"]
    assert [(s.lang, s.words) for s in got[3].spans] == [("north", 30), ("south", 50)]
    assert got[1].score == 1 and 0.5 < got[3].score < 1 and got[4].score == 0


def test_copies_teach_a_language_once(spark):
    rng = random.Random(7)
    rows = [(prose(rng, words), lang) for _ in range(20) for words, lang in ((NORTH, "north"), (SOUTH, "south"))]
    once, often = (language_id.fit_languages(spark.createDataFrame(rows + rows[:1] * n, "text string, lang string"))
                   for n in (0, 500))
    assert all(np.array_equal(a, b) for a, b in zip(once, often, strict=True))


def test_compression_tells_held_out_texts_apart(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, NORTH if i % 2 else [w.upper() + "!!" for w in SOUTH], 150)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (301, None)], "doc_id long, quality int")
    model = compression_classifier.fit_compression(docs, labels)
    scores = {r.doc_id: r.score for r in compression_classifier.score_quality(docs, model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(300, 400))
    assert scores[1000] == scores[1001] and 0 <= scores[1000] <= 1
    assert compression_classifier.fit_compression(docs, labels.limit(0)) is None


def test_compression_learns_from_a_few_labels(spark):
    rng = random.Random(9)
    docs = spark.createDataFrame([(i, prose(rng, NORTH if i % 2 else SOUTH, 80)) for i in range(100)],
                                 "doc_id long, text string")
    for few in (2, 5):
        labels = spark.createDataFrame([(i, i % 2) for i in range(60) if i % 2 or i < 2 * few], "doc_id long, quality int")
        scores = compression_classifier.score_quality(docs, compression_classifier.fit_compression(docs, labels))
        found = {r.doc_id: r.score for r in scores.where("doc_id >= 60").collect()}
        assert min(found[i] for i in found if i % 2) > max(found[i] for i in found if not i % 2)


def test_fewest_bytes_move():
    sizes, capacities = [50, 10, 40], [25, 25, 25, 25]
    moved = resharding.cheapest_transfers(sizes, capacities)
    assert sum(moved.values()) == 40  # what is beyond the capacities of shards 0 and 2
    for i, capacity in enumerate(capacities):
        size = (sizes + [0])[i]
        assert size + sum(n for (_, b), n in moved.items() if b == i) - sum(
            n for (a, _), n in moved.items() if a == i) == capacity


def test_groups_move_as_little_as_possible():
    blocks = [resharding.Block(group, group % 3, f"{group % 3}-{group // 15}", 10) for group in range(60)]
    for shards in (2, 3, 4, 5, 6):
        placed = resharding.place_groups(blocks, shards)
        moved = sum(b.size for b in blocks if placed[b.group] != b.shard)
        assert moved == sum(max(0, 200 - (600 // shards if i < shards else 0)) for i in range(3))
        assert set(Counter(placed.values()).values()) == {60 // shards}
    assert resharding.place_groups([], 3) == {}


def test_shards_are_equal_and_rows_whole(spark, tmp_path):
    rng = random.Random(9)
    texts = [None, "", "same text", "another text"] + [prose(rng, NORTH, rng.randint(1, 40)) for _ in range(500)]
    rows = [(i % 890, rng.choice(texts), i, "g", i) for i in range(900)]
    rows += [(i, "a text with more copies than a shard can hold " * 3, i, "g", i) for i in range(900, 1300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot long, `group` string, _shard long")
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    resharding.write_shards(docs, old, 4)
    resharding.reshard(spark, old, new, 5, docs.schema)
    for path, count in ((old, 4), (new, 5)):
        got = resharding.read_shards(spark, path, docs.schema).collect()
        assert sorted((r._shard, r.doc_id, r.text or "-", r.group) for r in got) == sorted(
            (n, i, t or "-", g) for i, t, _, g, n in rows)
        slots, sizes, homes = defaultdict(list), Counter(), defaultdict(set)
        for r in got:
            slots[r.shard].append(r.slot)
            sizes[r.shard] += r.size
            homes[r.text or ""].add(r.shard)
        assert len(sizes) == count and max(sizes.values()) < 1.05 * min(sizes.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert [len(h) for text, h in homes.items() if not text.startswith("a text with more")] == [1] * (len(homes) - 1)
    before, after = ({r.file for r in spark.read.parquet(f"{path}/layout").collect()} for path in (old, new))
    assert len(before & after) > len(before) / 2


def test_shards_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    resharding.write_shards(docs, str(tmp_path / "old"), 4)
    resharding.reshard(spark, str(tmp_path / "old"), str(tmp_path / "new"), 3, docs.schema)
    assert resharding.read_shards(spark, str(tmp_path / "new"), docs.schema).count() == 0
