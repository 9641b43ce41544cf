"""Spelling variants: words one edit apart, each led to its most frequent neighbour.

Pairs are found by asymmetric q-chunks. The shorter word of a pair gives two
disjoint chunks, each half as long as the word; the longer one gives all its
positional grams of that length. One inserted, deleted or replaced code point
can spoil only one of the two chunks and moves the other by one place at most,
so every pair one edit apart shares a gram at nearly the same place. Only pairs
that do are compared in full, as part of the join, so that rows of mere
candidates are never made.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigframe.llm.joins import stored

# Letters of a word: Latin without and with accents, and what lies between these in Latin-1.
WORD = "[A-Za-zÀ-ÿ]+"


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``(word, n)``: how often each word occurs in all texts, A-Z taken as a-z.

    Words are the longest runs of ``WORD``; shorter ones than ``least_length``
    code points and rarer ones than ``least_count`` are left out. A null text
    has no words. Occurrences are added up before the shuffle, so no frequent
    word gathers in one task.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    counts = runs.where(F.length("word") >= least_length).groupBy(lower.alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def _grams(word: str, size: Column) -> Column:
    """All grams of ``size`` code points with their places, from 0."""
    starts = F.sequence(F.lit(0), F.length(word) - size)
    return F.transform(starts, lambda i: F.struct(F.substring(F.col(word), i + 1, size).alias("gram"), i.alias("place")))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)``: every ordered pair of distinct words that differ by one edit, once.

    ``words`` has distinct ``word`` values of at least two code points, each with
    its count ``n``.
    """
    half = F.floor(F.length("word") / 2).cast("int")
    chunk = F.explode(
        F.transform(
            F.array(F.lit(0), half),
            lambda i: F.struct(F.substring(F.col("word"), i + 1, half).alias("gram"), i.alias("place")),
        )
    ).alias("c")
    # A chunk may have moved by one place in the other word.
    moved = F.explode(F.sequence(F.col("c.place") - 1, F.col("c.place") + 1)).alias("place")
    short = words.select("word", "n", F.length("word").alias("size"), chunk).select(
        "word", "n", "size", F.col("c.gram").alias("gram"), moved
    )
    # A word meets those as long as itself and those shorter by one.
    sizes = F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("size")
    long = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), sizes)
    long = long.select(
        "other", "other_n", "size", F.explode(_grams("other", F.floor(F.col("size") / 2).cast("int"))).alias("g")
    ).select("other", "other_n", "size", "g.gram", "g.place")
    once = (F.length("other") > F.col("size")) | (F.col("word") < F.col("other"))
    same = [short[c] == long[c] for c in ("size", "gram", "place")]
    # Spark guesses the size of the grams from the far smaller word table: without the hint it may collect them all to
    # broadcast them.
    pairs = short.withColumnRenamed("size", "_size").hint("merge").join(
        long, (F.col("_size") == long["size"]) & same[1] & same[2] & once & (F.levenshtein("word", "other", 1) == 1)
    )
    pairs = pairs.select("word", "n", "other", "other_n").distinct()
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for the rows ``(word, form)``: follow the forms to the last one.

    A form has several times the count of its word, so chains end and are
    short; each round doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if further.where("next is not null").isEmpty():
            return roots
        roots = further.drop("next")


def spelling_variants(
    docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Group the words of all texts by spelling: ``(word, form, root, n, n_near, form_n)``, one row per word.

    ``n_near`` counts the words that differ from ``word`` by one inserted,
    deleted or replaced code point. ``form`` is the most frequent of them (of
    equally frequent ones the first in code-point order) if it occurs at least
    ``ratio`` times as often as the word, else null; ``form_n`` is its count.
    ``root`` is where forms lead in the end, or the word itself. Other columns
    of ``docs`` are not read. Repeated rows count each time; without words the
    result is empty.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    words = stored(word_counts(docs, text, least_length, least_count))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    near = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    leads = F.col("form_n") >= ratio * F.col("n")
    found = stored(
        near.select(
            "word",
            F.when(leads, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, F.col("form_n")).alias("form_n"),
        )
    )
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
