"""Spelling variants: words one letter apart, found by walking a trie level by level.

A level of the trie is a table of nodes (word beginnings) and their edges, dealt
out over the cluster.  The frontier holds (word, position, node, edits) states.
At each level every state is joined with the edges of its node: it follows the
word's next letter, or, at most once, another letter or the letter after next.
A state that ends with a word after one edit has found a neighbour.

Two words that differ by one letter share their first or their last half.  So
words are walked both forwards and backwards, and edited only in the second half
of each walk, where nodes have few edges.  An edge that leads to a single word
is not followed; the rest of the two words is compared at once.  The number of
levels is that of the longest beginning or end that two words share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.session import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
# A word's form is at least this many times as frequent as the word.
FORM_RATIO = 2

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the runs of letters in all texts, A-Z lower-cased, that are long and frequent enough."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text).cast("string"), F.lit(LETTERS), F.lit(0))).alias("run"))
    # Case is folded once for each different run.
    counts = runs.where(F.length("run") >= least_letters).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return (counts.groupBy(F.translate("run", _UPPER, _UPPER.lower()).alias("word")).agg(F.sum("n").alias("n"))
                  .where(F.col("n") >= least_count))


def _letter(text: str, place: Column) -> Column:
    """The letter at a place counted from 0; empty at the end of the word."""
    return F.substring(F.col(text), place + 1, F.lit(1))


def _follow(states: DataFrame, depth: int) -> DataFrame:
    """The states one level on, and the neighbours found on the way in ``found``.

    States without edits are the words that share their first ``depth`` letters with
    another one; they also make up the level's edges.
    """
    words = states.where("edits = 0")
    edges = (words.groupBy("backwards", "node", F.substring("word", depth + 1, 1).alias("letter"))
                  .agg(F.count(F.lit(1)).alias("below"), F.max("word").alias("only")))
    only = F.when(F.col("below") == 1, F.col("only")).alias("only")
    nodes = edges.groupBy("backwards", "node").agg(F.collect_list(F.struct("letter", only)).alias("edges"))

    half = F.when(F.col("backwards"), F.ceil(F.length("word") / 2)).otherwise(F.floor(F.length("word") / 2))
    waiting = (F.col("edits") == 0) & (half > depth)
    ready = states.where(~waiting).join(nodes, ["backwards", "node"]).select(
        "backwards", "word", "at", "node", "edits", _letter("word", F.col("at")).alias("own"),
        _letter("word", F.col("at") + 1).alias("after"), "edges")
    letter, own = F.col("letter"), F.col("own")
    may_edit = (F.col("edits") == 0) & (own != "")
    # Replacing finds each pair once, from the word with the smaller letter.
    keeps, replaces, skips = letter == own, may_edit & (letter > own), may_edit & (letter == F.col("after"))
    moves = F.array(F.when(keeps, F.struct("edits", (F.col("at") + 1).alias("at"))),
                    F.when(replaces, F.struct(F.lit(1).alias("edits"), (F.col("at") + 1).alias("at"))),
                    F.when(skips, F.struct(F.lit(1).alias("edits"), (F.col("at") + 2).alias("at"))))
    moved = (ready.select("*", F.inline("edges")).where(keeps | replaces | skips)
                  .select("backwards", "word", "node", "letter", "only", F.explode(moves).alias("move"))
                  .where("move is not null")
                  .select("backwards", "word", "move.at", "node", "letter", "only", "move.edits"))
    rest_is_equal = F.substring(F.col("only"), F.lit(depth + 2), F.length("only")) == \
        F.substring(F.col("word"), F.col("at") + 1, F.length("word"))
    found = F.when((F.col("edits") == 1) & rest_is_equal, F.col("only"))
    onward = moved.select("backwards", "word", "at", F.concat("node", "letter").alias("node"), "edits",
                          found.alias("found"), "only").where("found is not null or only is null").drop("only")
    shared = edges.where("below > 1").select("backwards", F.concat("node", "letter").alias("node"))
    later = states.where(waiting).withColumn("at", F.lit(depth + 1)).withColumn("node", F.substring("word", 1, depth + 1))
    return onward.unionByName(later.join(shared, ["backwards", "node"], "left_semi").select(onward.columns))


def near_words(words: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, near) for all pairs of different words with one letter inserted, deleted or replaced, both ways round.

    ``words`` has each ``word`` once, of ``least_letters`` letters or more.
    """
    depth = least_letters // 2
    both = words.select(F.explode(F.array(F.struct(F.lit(False).alias("backwards"), F.col("word").alias("word")),
                                          F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("word"))))
                        .alias("way")).select("way.*")
    states = stored(both.select("backwards", "word", F.lit(depth).alias("at"),
                                F.substring("word", 1, depth).alias("node"), F.lit(0).alias("edits"),
                                F.lit(None).cast("string").alias("found")), "trie_states")
    levels = [states]
    while not states.isEmpty():
        level = stored(_follow(states, depth), "trie_states")
        levels.append(level)
        states, depth = level.where("found is null"), depth + 1
    found = reduce(DataFrame.unionByName, levels).where("found is not null")
    ahead = [F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "found")]
    pairs = found.select(*ahead).distinct()
    return pairs.select(F.explode(F.array(F.struct("word", F.col("found").alias("near")),
                                          F.struct(F.col("found").alias("word"), F.col("word").alias("near"))))
                        .alias("pair")).select("pair.*")


def group_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of every word of ``words`` (word, n).

    ``form`` is the most frequent near word, the first in code-point order of several,
    if it is at least ``ratio`` times as frequent; otherwise null.  ``root`` is where
    the forms lead to, one after the other.  An empty table gives no rows.
    """
    words = stored(words.select("word", "n"), "words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (near_words(words, least_letters).join(counts, "near").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n")), "words")
    # Each step follows twice as many forms as the one before, until none leads on.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = stored(roots.join(onward, "root", "left"), "word_roots")
        if further.where("_next is not null").isEmpty():
            break
        roots = further.select("word", F.coalesce("_next", "root").alias("root"))
    return formed.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n",
                                                     F.coalesce("root", "word").alias("root"))


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """``group_variants`` of the words of all texts.  Null and empty texts have none; repeated rows count again."""
    return group_variants(count_words(docs, text, least_letters, least_count), least_letters, ratio)
