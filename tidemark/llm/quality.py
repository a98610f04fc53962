"""Document quality rules: a threshold table compiled into one projection.

Every measure is a built-in expression over the whole text, so the rules run inside the
scan's stage without a shuffle, a join or a user function.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import SPACE_PATTERN

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("and", "in", "is", "of", "that", "the", "to", "was",
              "der", "die", "ein", "ist", "mit", "und", "von", "zu",
              "de", "est", "et", "la", "le", "les", "un", "une",
              "del", "el", "en", "las", "los", "no", "para", "que")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words")


@dataclass(frozen=True)
class Threshold:
    """A document fails when the SQL expression `measure` lies below `low` or above `high`."""

    measure: str
    low: float | None = None
    high: float | None = None


BASE_RULES = (
    Threshold("n_words", low=50),
    Threshold("try_divide(100 * n_repeat_words, n_words)", high=50),
)
STYLE_RULES = (
    Threshold("try_divide(word_chars, n_words)", low=2, high=15),
    Threshold("try_divide(n_symbols, n_words)", high=0.1),
    Threshold("n_stop_words", low=2),
    Threshold("try_divide(n_dup_lines, n_lines)", high=0.5),
)


def fails(rules: tuple[Threshold, ...]) -> Column:
    """True where any rule fails; a measure without a value (a text without words) fails nothing."""
    tests = [F.expr(r.measure) < r.low for r in rules if r.low is not None]
    tests += [F.expr(r.measure) > r.high for r in rules if r.high is not None]
    return reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for t in tests], F.lit(False))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each whole text to `docs`.

    A null text counts as empty: all its measures are 0. Columns of `docs` that have a
    measure's name are replaced; all others are kept. `n_stop_words` counts distinct
    stop words, `n_dup_lines` lines with a word that equal an earlier line.

    `n_repeat_words` counts the words inside three-word windows that occur twice or more.
    Sorting the windows brings equal ones together; each repeated position then adds the
    words up to the next one, three at most.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in MEASURES]
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = docs.select(
        F.struct(*kept).alias("doc"), body.alias("body"),
        F.array_remove(F.split(body, SPACE_PATTERN), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counts = words.select(
        "doc", "words", F.greatest(F.size("words") - 2, F.lit(0)).alias("n"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_intersect("words", F.array(*map(F.lit, STOP_WORDS)))).cast("long").alias("n_stop_words"))
    single = MEASURES[:-1]
    columns = counts.select(
        "doc", "n", *single, F.slice("words", 1, F.col("n")).alias("a"), F.slice("words", 2, F.col("n")).alias("b"),
        F.slice("words", 3, F.col("n")).alias("c"), F.slice(F.sequence(F.lit(1), F.col("n") + 1), 1, F.col("n")).alias("i"))
    ordered = columns.select("doc", "n", *single, F.sort_array(F.arrays_zip("a", "b", "c", "i")).alias("w"))
    equal = ordered.select("doc", *single, F.arrays_zip("w", F.slice("w", 2, F.col("n")).alias("v")).alias("pairs")).select(
        "doc", *single, F.filter("pairs", lambda p: (p.w.c == p.v.c) & (p.w.b == p.v.b) & (p.w.a == p.v.a)).alias("pairs"))
    places = F.array_sort(F.array_distinct(F.concat(
        F.transform("pairs", lambda p: p.w.i), F.transform("pairs", lambda p: p.v.i))))
    covered = F.aggregate(
        places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-2).alias("last")),
        lambda s, i: F.struct((s.n + F.least(F.lit(3), i - s.last)).alias("n"), i.alias("last")), lambda s: s.n)
    return equal.select("doc.*", *single, covered.alias("n_repeat_words"))


def judge(docs: DataFrame, text: str = "text", base: tuple[Threshold, ...] = BASE_RULES,
          style: tuple[Threshold, ...] = STYLE_RULES) -> DataFrame:
    """Add the measures, `base_failed` and `kept` (no rule of either table fails) to `docs`."""
    measured = measure(docs.drop("base_failed", "kept"), text)
    return measured.withColumn("base_failed", fails(base)).withColumn("kept", ~F.col("base_failed") & ~fails(style))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` that pass all rules, with their columns unchanged."""
    judged = judge(docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))).select("row", "kept", F.monotonically_increasing_id().alias("at"))
    # a condition on the row number keeps the optimizer from computing all measures again inside the filter
    return judged.where("kept AND at >= 0").select("row.*")
