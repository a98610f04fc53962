"""Scoring of logged assistant answers with term lexicons and numeric checks.

Every score is a column expression over the answer's sentences, so a response table of
any size is scored in one narrow pass with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What an answer talks about: word stems by topic, with how much one sentence on it counts.
TOPICS = {
    "risk_awareness": {"risk": 1.0, "volatil": 1.0, "drawdown": 1.0, "hedg": 0.8, "uncertain": 0.6, "exposure": 0.6},
    "actionability": {"buy": 1.0, "sell": 1.0, "hold": 0.8, "reduce": 0.8, "stop-loss": 1.0, "target": 0.6, "wait": 0.6},
    "market_context": {"sector": 1.0, "inflation": 1.0, "interest rate": 1.0, "economy": 0.8, "index": 0.6, "earnings": 0.8},
}
FIGURES = r"[$€£]\s?\d|\d\s?%|\d+\.\d+"


def sentences(text: Column) -> Column:
    """The non-blank lines and sentences of an answer."""
    return F.filter(F.split(text, r"\n+|(?<=[.!?])\s+"), lambda s: F.length(F.trim(s)) > 0)


def topic_score(parts: Column, terms: dict[str, float], enough: float = 2.0) -> Column:
    """Weight of the sentences on a topic, each counted by its heaviest term; ``enough`` of them give 1."""
    def weight(sentence: Column) -> Column:
        low = F.lower(sentence)
        found = [F.when(low.contains(t), F.lit(w)).otherwise(F.lit(0.0)) for t, w in terms.items()]
        return F.greatest(*found)

    # a sentence that an answer repeats tells nothing new
    total = F.aggregate(F.array_distinct(parts), F.lit(0.0), lambda s, x: s + weight(x))
    return F.least(total / enough, F.lit(1.0))


def clarity(parts: Column) -> Column:
    """How close sentences come to 15 words on average, times the share of distinct ones; 0 without sentences."""
    words = F.aggregate(parts, F.lit(0.0), lambda s, x: s + F.size(F.split(F.trim(x), r"\s+")))
    mean = F.try_divide(words, F.size(parts))
    fresh = F.try_divide(F.size(F.array_distinct(parts)), F.size(parts))
    return F.coalesce(fresh * F.least(mean / 15.0, F.try_divide(F.lit(15.0), mean)), F.lit(0.0))


def rubric(text: Column) -> dict[str, Column]:
    """Topic scores, clarity and length fit (1 from 40 to 250 words, less in proportion outside), and their mean."""
    parts = sentences(text)
    cols = {name: topic_score(parts, terms) for name, terms in TOPICS.items()}
    words = F.regexp_count(text, F.lit(r"\S+"))
    cols["clarity"] = clarity(parts)
    cols["length_score"] = F.least(F.lit(1.0), words / 40.0, F.coalesce(F.try_divide(F.lit(250.0), words), F.lit(0.0)))
    cols["composite"] = sum(list(cols.values())[1:], cols["risk_awareness"]) / float(len(cols))
    return cols


def quality(text: Column, prompt: Column) -> dict[str, Column]:
    """How an answer serves its prompt.

    ``relevance`` is the share of the prompt's distinct words of four letters or more that the
    answer takes up, ``financial`` the share of its sentences with a figure (half of
    them give 1), and ``accuracy`` the mean of these two and clarity.
    """
    parts = sentences(text)
    asked = F.array_distinct(F.regexp_extract_all(F.lower(prompt), F.lit(r"\p{L}{4,}"), F.lit(0)))
    told = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{4,}"), F.lit(0)))
    figures = F.size(F.filter(parts, lambda s: s.rlike(FIGURES)))
    cols = {"financial": F.least(F.coalesce(F.try_divide(2.0 * figures, F.size(parts)), F.lit(0.0)), F.lit(1.0)),
            "risk": topic_score(parts, TOPICS["risk_awareness"]), "clarity": clarity(parts),
            "action": topic_score(parts, TOPICS["actionability"]),
            "relevance": F.coalesce(F.try_divide(F.size(F.array_intersect(asked, told)), F.size(asked)), F.lit(0.0))}
    cols["accuracy"] = (cols["financial"] + cols["clarity"] + cols["relevance"]) / 3.0
    return cols


NUMBER = r"-?\d+(\.\d*)?"


def numeric_accuracy(text: Column, expected: Column) -> tuple[Column, Column]:
    """(n_matched, score): closest number in the text to each named non-zero expected metric."""
    metrics = F.map_entries(F.from_json(expected, "map<string,double>"))
    low = F.lower(text)
    named = F.filter(metrics, lambda e: e["value"].isNotNull() & (e["value"] != 0)
                     & low.contains(F.lower(e["key"])))
    nums = F.transform(F.regexp_extract_all(text, F.lit(NUMBER), 0), lambda x: x.cast("double"))
    nums = F.filter(nums, lambda x: x.isNotNull())

    def acc(e):
        best = F.array_min(F.transform(nums, lambda n, i: F.struct(F.abs(n - e["value"]).alias("d"),
                                                                   i.alias("i"), n.alias("n"))))
        return F.greatest(F.lit(0.0), 1.0 - F.abs(best["n"] - e["value"]) / F.abs(e["value"]))

    accs = F.when(F.size(nums) > 0, F.transform(named, acc)).otherwise(F.array().cast("array<double>"))
    n = F.coalesce(F.size(accs), F.lit(0))
    total = F.aggregate(accs, F.lit(0.0), lambda a, x: a + x)
    score = F.when(n > 0, total / n).otherwise(0.0)
    return n.cast("int"), score
