"""Grouping the spelling variants of a vocabulary with a trie held as a table.

Two words that differ by one character have the same beginning up to there and
the same rest after it.  All words are therefore laid into a trie, whose edges
are rows.  Words start as states at the forks on their own path, take one wrong
turn there (another character in place of theirs, or one too many), and from
then on must follow edges that spell the rest of the word.  Each round joins all
states with the edge table and takes them one edge further; a state whose word
is used up where another word ends has found a neighbour.

Near the root everything forks, so wrong turns are only taken in the second half
of a word.  Those in the first half are found in a second trie, of the words
read backwards.  Stretches without forks are one edge, so there are as many
rounds as forks in a row, whatever the length of the words.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.lineage import save

#: Letters of which words consist: those of ASCII and the upper half of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"


def vocabulary(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n``: words of ``docs(text)`` and how often they occur.

    A word is a longest run of `LETTERS`, with A-Z in lower case.  Those with
    fewer than ``least_length`` letters or ``least_count`` occurrences are left
    out.  Null and empty texts have none; repeated rows count each time.
    """
    folded = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    # A run that is long enough matches as a whole, from its first letter on.
    runs = F.regexp_extract_all(folded, F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    counts = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def _rest(text: str, begin: Column | int) -> Column:
    """``text`` from its character ``begin`` on, counted from 1."""
    return F.substring(F.col(text), begin, F.length(text))


def _trie(words: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Starting states, edges and ends of the tries of all ``words(word, n)``, read both ways.

    Only the second half of each path is there, with one more node for words
    that are a character longer than the one that is looked up.
    """
    both = words.select("n", F.explode(F.array(
        F.struct(F.lit(False).alias("backwards"), F.col("word").alias("text")),
        F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("text")))).alias("way")).select("way.*", "n")
    length = F.length("text")
    places = both.select("*", F.explode(F.sequence(F.floor((length - 1) / 2).cast("int"), length)).alias("at"))
    begun = F.substring(F.col("text"), F.lit(1), F.col("at"))
    places = save(places.select("*", F.xxhash64("backwards", begun).alias("node"), F.substring(F.col("text"), F.col("at") + 1, F.lit(1)).alias("step")))
    # A node where some words go on in different ways, or one ends.  Saved, so that the join can split a node that many words pass.
    forks = save(places.groupBy("node").agg(F.min("step").alias("_a"), F.max("step").alias("_b")).where("_a != _b").select("node"))
    at_forks = places.where("step != ''").join(forks, "node", "left_semi").unionByName(places.where("step = ''"))
    stops = F.array_sort(F.collect_list(F.struct("at", "node"))).alias("stops")
    paths = save(at_forks.groupBy("backwards", "text", "n").agg(stops))

    stop = F.posexplode("stops").alias("k", "stop")
    later = F.get("stops", F.col("k") + 1)
    hops = paths.select("*", stop).select(
        "backwards", "text", "n", "stop.*", later["node"].alias("child"),
        F.substring(F.col("text"), F.col("stop.at") + 1, later["at"] - F.col("stop.at")).alias("label"))
    starts = hops.where(F.col("at") >= F.floor(length / 2)).select("backwards", "text", "n", "node", _rest("text", F.col("at") + 1).alias("rest"))
    edges = hops.where("child is not null").select("node", "label", "child").distinct()
    ends = hops.where("child is null").select("node", F.col("text").alias("other"), F.col("n").alias("other_n"))
    return starts, edges, ends


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs of ``words(word, n)`` that differ by one character.

    One is the other with a character inserted, deleted or replaced.  Each pair
    comes both ways.  Words are distinct and neither null nor empty.
    """
    starts, edges, ends = _trie(words)
    edges = save(edges)
    state = ["backwards", "text", "n"]
    size = F.length("label")
    own, other = F.substring("rest", 1, 1), F.substring("label", 1, 1)
    tail = F.substring(F.col("label"), F.lit(2), size)
    # Of two words of equal length, that with the smaller character looks for the other; else the shorter one does.
    replaced = F.when((own != "") & (own < other) & (F.substring(F.col("rest"), F.lit(2), size - 1) == tail), _rest("rest", size + 1))
    inserted = F.when(F.substring(F.col("rest"), F.lit(1), size - 1) == tail, _rest("rest", size))
    turned = starts.join(edges, "node").where(own != other)
    states = save(turned.select(*state, F.col("child").alias("node"), F.explode(F.array(replaced, inserted)).alias("rest")).where("rest is not null"))
    rounds = [states]
    while not (live := states.where("rest != ''")).isEmpty():
        going = live.withColumn("_step", own).join(edges.withColumn("_step", other), ["node", "_step"])
        going = going.where(F.substring(F.col("rest"), F.lit(1), size) == F.col("label"))
        states = save(going.select(*state, F.col("child").alias("node"), _rest("rest", size + 1).alias("rest")))
        rounds.append(states)
    found = reduce(DataFrame.unionByName, rounds).where("rest = ''").join(ends, "node")

    def named(text: str) -> Column:
        return F.when(F.col("backwards"), F.reverse(text)).otherwise(F.col(text))

    pairs = found.select(F.struct(named("text").alias("word"), "n").alias("a"), F.struct(named("other").alias("word"), F.col("other_n").alias("n")).alias("b"))
    pairs = pairs.where(F.levenshtein("a.word", "b.word", 1) == 1).distinct()  # nodes are hashes
    turns = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    return pairs.select(turns).select("pair.a.*", F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` of every word with a form, where ``root`` is the last one reached from form to form."""
    roots = save(forms.select("word", F.col("form").alias("root")))
    while True:
        later = roots.select(F.col("word").alias("root"), F.col("root").alias("_later"))
        steps = save(roots.join(later, "root", "left").select("word", F.coalesce("_later", "root").alias("root"), F.col("_later").isNotNull().alias("_moved")))
        roots = steps.select("word", "root")
        if steps.where("_moved").isEmpty():
            return roots


def spelling_forms(words: DataFrame, factor: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words(word, n)``.

    ``form`` is the most frequent word that differs by one character, the
    smallest of several, if it is at least ``factor`` (2 or more) times as
    frequent; else it is null.  ``root`` is where forms of forms lead, the word
    itself if it has none; ``n_near`` counts the words that differ by one
    character.  Words are distinct and neither null nor empty; further columns
    are ignored, and an empty table gives no rows.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more")
    words = save(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("_n"), F.col("near").alias("form"))).alias("best")
    found = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form = -F.col("best._n") >= F.col("n") * factor
    found = save(found.select("word", "n_near", F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best._n")).alias("form_n")))
    roots = _last_forms(found.where("form is not null"))
    return words.join(found, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
