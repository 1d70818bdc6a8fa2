"""Heuristic quality rules as a short-circuit cascade of built-in column expressions.

Every rule is a Spark expression over the text that is true for a document to reject. A bounded
sample tells how long each rule takes and how many documents it rejects; the rules then run in
order of rejections per second, and a document that one rule rejects skips the rest. The order
changes the work done, never the verdict, which depends on the document alone.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.context import new_run_dir
from callscope.sources.tables import read_table

#: Documents with fewer words are rejected.
MIN_WORDS = 50
#: Highest share of words inside repeated three-word windows, in percent.
MAX_REPEATED_PERCENT = 50
#: Documents on which the costs and rejections of the rules are estimated.
SAMPLE_ROWS = 1000
#: Shorter times can't be told apart.
LEAST_SECONDS = 0.001

#: Scripts that put no spaces between words, so that a run between spaces is a phrase or a sentence.
UNSPACED = "".join(rf"\p{{Is{name}}}" for name in (
    "Han", "Hiragana", "Katakana", "Bopomofo", "Yi", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan",
    "Javanese", "Balinese", "Tai_Tham", "New_Tai_Lue",
))

GAP = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def word_chars(words: Column) -> Column:
    """Characters inside words."""
    return F.length(F.array_join(words, "")).cast("long")


def symbol_count(text: Column) -> Column:
    """Characters that markup and tables are made of."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the text.

    Each window becomes one number: its hash in the upper bits, its position in the lower ones
    (just as many as the text needs). Sorting brings equal windows together without comparing
    pairs, so the cost grows with n log n. Different windows can share the upper bits, so those
    that look equal are sorted once more by their words.
    """
    zero, three = F.lit(0).cast("long"), F.lit(3).cast("long")

    def window(place: Column) -> Column:
        three_words = F.struct(*(F.get(words, place.cast("int") + i).alias(f"word_{i}") for i in range(3)))
        return F.struct(three_words.alias("words"), place.alias("place"))

    def covered(hashes: Column, room: Column) -> Column:
        same = lambda a, b: F.coalesce(a.bitwiseAND(-room) == b, F.lit(False))
        keys = F.sort_array(F.transform(hashes, lambda x, i: x.bitwiseAND(-room).bitwiseOR(i.cast("long"))))
        twice = bind(keys, lambda k: F.filter(k, lambda x, i: bind(x.bitwiseAND(-room), lambda y: (
            same(F.get(k, i + 1), y) | same(F.get(k, i - 1), y)
        ))))
        alike = F.sort_array(F.transform(twice, lambda x: bind(x.bitwiseAND(room - 1), window)))
        equal = lambda a, b: F.coalesce(a["words"] == b["words"], F.lit(False))
        places = F.sort_array(F.transform(
            bind(alike, lambda k: F.filter(k, lambda x, i: equal(F.get(k, i + 1), x) | equal(F.get(k, i - 1), x))),
            lambda x: x["place"],
        ))
        reach = bind(places, lambda p: F.transform(
            p, lambda x, i: F.least(three, F.coalesce(F.get(p, i + 1) - x, three))
        ))
        return F.aggregate(reach, zero, lambda total, x: total + x)

    windows = F.transform(
        F.slice(words, 1, F.size(words) - 2),
        lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)),
    )
    room = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(words))))
    return F.when(F.size(words) < 4, zero).otherwise(bind(windows, lambda h: (
        F.when(F.size(F.array_distinct(h)) == F.size(h), zero)
        .otherwise(bind(room, lambda r: covered(h, r)))
    )))


def rules(text: Column, words: Column) -> dict[str, Column]:
    """Name -> expression that is true for a document to reject."""
    n = F.size(words)
    shouted = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    # Vowel signs are marks: in some scripts these are as frequent as letters.
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", ""))
    unspaced = F.length(F.regexp_replace(text, rf"[^{UNSPACED}]+", ""))
    return {
        "too_few_words": n < MIN_WORDS,
        "repeated_words": 100 * repeated_words(words) > MAX_REPEATED_PERCENT * n,
        "many_symbols": 5 * symbol_count(text) > n,
        "repeated_lines": 2 * repeated_lines(text) > F.size(F.split(text, "\n")),
        "odd_word_length": bind(word_chars(words), lambda chars: (
            (chars < 2 * n) | ((chars > 15 * n) & (2 * unspaced <= letters))
        )),
        "mostly_capitals": 2 * shouted > letters,
        "few_letters": 2 * letters < word_chars(words),
    }


def _with_words(docs: DataFrame, text: str) -> DataFrame:
    return docs.withColumns({"_text": F.coalesce(F.col(text), F.lit("")), "_words": words_of(F.col(text))})


def cascade_order(spark: SparkSession, docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by falling rejections per second, measured on at most ``sample_rows`` documents.

    Documents are picked by hash and written once with their words. Every rule runs alone over them,
    twice, since the first run also compiles it. What an empty rule takes is not the rule's own cost.
    """
    path = f"{new_run_dir(spark, 'quality_rules')}/sample"
    share = sample_rows / max(docs.count(), 1)
    draw = F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 30)) / float(1 << 30)
    picked = docs.filter(draw < share).select(F.col(text).alias("text")).limit(sample_rows)
    _with_words(picked, "text").select("_text", "_words").write.parquet(path)
    sample = spark.read.parquet(path)

    def run(fails: Column) -> tuple[int, float]:
        found = []
        for _ in range(2):
            start = time.perf_counter()
            rejected = sample.agg(F.count_if(fails)).first()[0]
            found.append((rejected, time.perf_counter() - start))
        return found[-1]

    _, idle = run((F.size("_words") < 0) & (F.col("_text") == ""))
    worth = {}
    for name, fails in rules(F.col("_text"), F.col("_words")).items():
        rejected, seconds = run(fails)
        worth[name] = rejected / max(seconds - idle, LEAST_SECONDS)
    return sorted(worth, key=lambda name: -worth[name])


def first_failure(text: Column, words: Column, order: list[str]) -> Column:
    """The first rule of ``order`` that rejects the document, else null; later rules don't run."""
    by_name = rules(text, words)
    verdict = F
    for name in order:
        verdict = verdict.when(F.coalesce(by_name[name], F.lit(True)), F.lit(name))
    return verdict


def keep_good(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their columns. Null and empty texts are rejected."""
    order = cascade_order(spark, docs, text)
    value = F.coalesce(F.col(text), F.lit(""))
    # The words are bound inside the filter: as a column, the optimizer would move their
    # expression into the rules and split the text again for every word.
    return docs.filter(bind(words_of(value), lambda words: first_failure(value, words, order)).isNull())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its measures, whether a basic rule fails, and whether the cascade keeps it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    order = cascade_order(spark, docs)
    measured = _with_words(docs, "text").select(
        "doc_id", "_text", "_words",
        F.size("_words").cast("long").alias("n_words"),
        word_chars(F.col("_words")).alias("word_chars"),
        symbol_count(F.col("text")).alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    rest = [name for name in order if name not in ("too_few_words", "repeated_words")]
    return (
        measured.withColumn("base_failed", base_failed)
        .withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(
            first_failure(F.col("_text"), F.col("_words"), rest).isNull()
        ))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept",
        )
    )
