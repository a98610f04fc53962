"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for other spellings.

The field scores whole spans of up to six words. Dynamic programming over a region of text picks
the boundaries and kinds of all spans together. It is trained on what the patterns find in a
bounded sample, respelled in ways that the patterns miss.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
TRAINING_ROWS = 300  # documents that the field is fitted on, half with e-mail addresses and half with phone numbers,
TRAINING_CHARS = 10_000  # and their greatest length
SPAN_WORDS = 6
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_CLUE = re.compile(r"[0-9@][^\x20\x09-\x0D]*|[(\[]at[)\]]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def patterns(text: str) -> list[Span]:
    """Well-formed addresses and numbers by kind, then start; per kind leftmost and without overlap."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            start = at
            while start > last and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
                start -= 1
            if start < at:
                out.append(Span("email", start, last := domain.end(), True))
        at = text.find("@", at + 1)
    out += [Span("ip", m.start(), m.end(), True) for m in _IP.finditer(text)
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append(Span("card", m.start(), m.end(), True))
    out += [Span("phone", m.start(), m.end(), True) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


def _regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Word positions of the stretches around digits and at signs, with two words on either side."""
    words: list[tuple[int, int]] = []
    for clue in _CLUE.finditer(text):
        if words and clue.start() < words[-1][1]:
            continue
        start = clue.start()
        for _ in range(3):  # back over the word itself and two more
            while start > 0 and text[start - 1] in " \t\n\v\f\r":
                start -= 1
            while start > 0 and text[start - 1] not in " \t\n\v\f\r":
                start -= 1
        if words and start > words[-1][1]:
            yield words
            words = []
        after = 0
        for m in _WORD.finditer(text, words[-1][1] if words else start):
            words.append(m.span())
            after += m.start() > clue.start()
            if after == 2:
                break
    if words:
        yield words


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without punctuation around it."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    return start, end


def features(text: str, start: int, end: int, n_words: int) -> list[float]:
    """Measures of a whole span."""
    start, end = _trim(text, start, end)
    span = text[start:end]
    digits = "".join(c for c in span if "0" <= c <= "9")
    letters = sum(map(str.isalpha, span))
    n, rest = len(digits), re.sub(r"[0-9A-Za-z]", "", span)
    parts = re.split(r"[.]", span)
    at = len(re.findall(r"@|[(\[]at[)\]]", span))
    bins = [float(lo <= n <= hi) for lo, hi in ((0, 0), (1, 6), (7, 8), (9, 9), (10, 10), (11, 12), (13, 19), (20, 10**9))]
    return [1.0, *bins, float(letters == 0), float(letters > 0 and at == 0), float(at == 1), float(at == 1 and "." in span.split("@")[-1]),
            float(len(parts) == 4 and all(p.isdecimal() and len(p) < 4 for p in parts)), float(13 <= n <= 19 and luhn(digits)),
            float(span[:1] == "+"), float("(" in span and letters == 0), float(set(rest) <= set(" -().+")), float(n_words), float(n_words == 1),
            float("-" in span and letters == 0), float(start > 0 and text[start - 1] in "\"'")]


def _spans_of(text: str, words: list[tuple[int, int]]) -> np.ndarray:
    """Features of every span of a region by first word and number of words; zero where the region ends."""
    rows = [features(text, words[i][0], words[i + n][1], n + 1) if i + n < len(words) else None
            for i in range(len(words)) for n in range(SPAN_WORDS)]
    width = next(len(r) for r in rows if r)
    return np.array([r or [0.0] * width for r in rows]).reshape(len(words), SPAN_WORDS, width)


def _scores(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores by first word, number of words and label; label 0 is plain text, one word at a time."""
    n = len(found)
    scores = found @ weights.T
    scores[:, 1:, 0] = -np.inf
    scores[np.add.outer(np.arange(n), np.arange(SPAN_WORDS)) >= n] = -np.inf
    return scores


def _gradient(found: np.ndarray, gold: list[tuple[int, int, int]], weights: np.ndarray) -> np.ndarray:
    """Observed minus expected features of one region."""
    n, scores = len(found), _scores(found, weights)
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0.0
    for j in range(1, n + 1):
        for size in range(1, min(SPAN_WORDS, j) + 1):
            ahead[j] = np.logaddexp(ahead[j], ahead[j - size] + np.logaddexp.reduce(scores[j - size, size - 1]))
    for i in range(n - 1, -1, -1):
        for size in range(1, min(SPAN_WORDS, n - i) + 1):
            behind[i] = np.logaddexp(behind[i], behind[i + size] + np.logaddexp.reduce(scores[i, size - 1]))
    after = np.concatenate([behind[1:], np.full(SPAN_WORDS, -np.inf)])[np.add.outer(np.arange(n), np.arange(SPAN_WORDS))]
    chance = np.exp(ahead[:n, None, None] + scores + after[:, :, None] - ahead[n])
    out = -np.einsum("nsy,nsf->yf", chance, found)
    for i, size, label in gold:
        out[label] += found[i, size - 1]
    return out


def decode(found: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The best split of a region into spans: first word, number of words, label."""
    n, scores = len(found), _scores(found, weights)
    best, back = np.full(n + 1, -np.inf), [(0, 0, 0)] * (n + 1)
    best[0] = 0.0
    for j in range(1, n + 1):
        for size in range(1, min(SPAN_WORDS, j) + 1):
            label = int(scores[j - size, size - 1].argmax())
            if (value := best[j - size] + scores[j - size, size - 1, label]) > best[j]:
                best[j], back[j] = value, (j - size, size, label)
    out, j = [], n
    while j:
        out.append(back[j])
        j = back[j][0]
    return out[::-1]


def _respelled(text: str, span: Span) -> tuple[str, Span] | None:
    """The text with one span written in a way that the patterns miss."""
    old = text[span.start : span.end]
    new = {"email": re.sub("[0-9]", "", old).replace("@", "(at)"), "phone": re.sub(r"^\+[0-9]+[\x20-]*", "", old)}.get(span.kind)
    return (text[: span.start] + new + text[span.end :], Span(span.kind, span.start, span.start + len(new), False)) if new else None


def examples(texts: list[str]) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """Regions with the spans that the patterns find in them, plain and respelled."""
    for text in texts:
        spans = patterns(text)
        for body, known in [(text, spans), *((new, [s]) for span in spans if span.kind in ("email", "phone")
                                             for text_, s in [_respelled(text[max(0, span.start - 60) : span.end + 60],
                                                                         span._replace(start=min(60, span.start), end=min(60, span.start) + span.end - span.start))]
                                             for new in [text_])]:
            for words in _regions(body):
                gold, taken = [], 0
                for span in sorted(known, key=lambda s: s.start):
                    inside = [i for i, (a, b) in enumerate(words) if a < span.end and b > span.start]
                    if inside and inside[0] >= taken and len(inside) <= SPAN_WORDS:
                        gold += [(i, 1, 0) for i in range(taken, inside[0])] + [(inside[0], len(inside), 1 + KINDS.index(span.kind))]
                        taken = inside[-1] + 1
                yield _spans_of(body, words), gold + [(i, 1, 0) for i in range(taken, len(words))]


def fit(texts: list[str], rounds: int = 15, rate: float = 0.3) -> np.ndarray | None:
    """Weights by label and feature that maximise the penalised likelihood of the examples; none without examples."""
    data = list(examples(texts))
    if not any(label for _, gold in data for *_, label in gold):
        return None
    weights = np.zeros((len(KINDS) + 1, data[0][0].shape[2]))
    step = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        for at in range(0, len(data), 50):
            slope = sum(_gradient(*example, weights) for example in data[at : at + 50]) - 0.01 * weights
            step += slope**2
            weights += rate * slope / np.sqrt(step)
    return weights


def find(text: str, weights: np.ndarray | None) -> list[Span]:
    """All spans of a text by kind, then start. The field only adds spans that touch no pattern's match."""
    out = patterns(text)
    if weights is not None:
        known = sorted((s.start, s.end) for s in out)
        for words in _regions(text):
            free = [w for w in words if not any(a < w[1] and b > w[0] for a, b in known)] if known else words
            if not any(_CLUE.search(text, *w) for w in free):
                continue
            for first, size, label in decode(_spans_of(text, words), weights):
                start, end = _trim(text, words[first][0], words[first + size - 1][1])
                if label and start < end and not any(a < end and b > start for a, b in known):
                    out.append(Span(KINDS[label - 1], start, end, False))
    return sorted(out, key=lambda s: (KINDS.index(s.kind), s.start))


def _trained(body: Column, docs: DataFrame, training_rows: int) -> np.ndarray | None:
    """The field's weights, fitted on those of the texts `body` in which a pattern finds an address or a number."""
    short = docs.select(body.alias("t")).where(F.length("t") <= TRAINING_CHARS)
    n_digits = lambda number: F.length(F.regexp_replace(number, "[^0-9]", ""))
    phone = F.exists(F.regexp_extract_all("t", F.lit(_PHONE.pattern), F.lit(0)), lambda number: n_digits(number).between(9, 15))
    sample = {r["t"]: None for held in (F.col("t").rlike(r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]+\.[A-Za-z0-9-]"), F.col("t").contains("+") & phone)
              for r in short.where(held).select(F.xxhash64("t").alias("h"), "t").distinct().orderBy("h", "t").limit(training_rows // 2).collect()}
    return fit(list(sample))


def scan(docs: DataFrame, text: str = "text", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add `personal` to `docs`: the spans of e-mail addresses, IP addresses, card and phone numbers.

    An element has `kind`, `start`, `end` (code points, end exclusive) and `base` (found by a
    fixed pattern); elements are ordered by kind, then start. A null text has none. The field is
    fitted on distinct texts in which a pattern finds an e-mail address or a phone number. Of
    either sort it takes those whose hashes are smallest: half of `training_rows` at most,
    none longer than `TRAINING_CHARS`.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    weights = _trained(body, docs, training_rows)

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,base:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        return pa.array([[s._asdict() for s in find(t.as_py(), weights)] for t in texts], kind)
    return docs.withColumn("personal", spans(body))


def masked(text: str, spans: list[Span]) -> str:
    """A text with each span replaced by its kind in brackets; spans that overlap become one."""
    parts, last = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= last:
            parts += [text[last : span.start], f"[{span.kind.upper()}]"]
        last = max(last, span.end)
    return "".join([*parts, text[last:]])


def mask(docs: DataFrame, text: str = "text", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Replace every span that `scan` finds in the texts by its kind in brackets. Null texts stay null.

    Spans are found and replaced in one pass, so a task needs one Python worker, not two at a time.
    """
    body = F.col(text).cast("string")
    weights = _trained(F.coalesce(body, F.lit("")), docs, training_rows)

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t.as_py(), find(t.as_py(), weights)) if t.is_valid else None for t in texts], pa.string())
    row = docs.select(F.struct("*").alias("row"), replaced(body).alias("_masked"))
    return row.select("row.*", "_masked").withColumn(text, F.col("_masked")).drop("_masked")
