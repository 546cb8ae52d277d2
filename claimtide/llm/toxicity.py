"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton on folded text.

Folding undoes common disguises: look-alike letters of other alphabets, accents,
and digits or signs written for letters.  Lexicon terms are beginnings of words,
learned with their weights from labelled texts.  Exceptions are harmless words that
begin like a term, and harmless phrases of two or three words around one; terms
inside them do not count.  The matched weight,
absolute and by length of the text, gives the score through a logistic curve.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from claimtide.llm.labelled import labelled_texts

#: Labelled documents of either class that the lexicon is learned from, at most.
SAMPLE_PER_CLASS = 1500

#: Beginnings of words considered as terms, in characters; longer words count as cut there.
TERM_LENGTHS = range(3, 13)

#: How many times as common in toxic texts a term must be.
PURITY = 8

#: Cyrillic and Greek letters that look like Latin ones, and signs and digits written for letters.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕαεικνορτυχ0134579@$", "abekmhopctyxijsaeiknoptuxoieastgas", strict=True))


def _folding() -> dict[int, str]:
    table = {c: " " for c in range(0x250) if not chr(c).isalnum()} | {c: " " for c in range(0x2000, 0x2070)}
    for c in range(0xC0, 0x250):
        plain = unicodedata.normalize("NFKD", chr(c).lower())[0]
        if plain.isalpha():
            table[c] = plain
    return table | {c: chr(c + 32) for c in range(65, 91)} | {ord(a): b for a, b in LOOK_ALIKES.items()}


FOLDING = _folding()


#: The same with accents kept, for languages in which they tell words apart.
ACCENTS_KEPT = {c: to for c, to in FOLDING.items() if to == " " or not 0xC0 <= c < 0x250}


def fold(text: str) -> str:
    """Lower-case text with disguises undone and one space around every word.

    Words with accents follow once more, as they are spelled, with two spaces between them.
    """
    text = text.lower()
    folded = f" {' '.join(text.translate(FOLDING).split())} "
    if text.isascii():
        return folded
    return folded + "".join(f" {w} " for w in text.translate(ACCENTS_KEPT).split() if not w.isascii())


@dataclass
class Lexicon:
    """Terms with their weights, exceptions, and the curve from matched weight to score."""

    weights: dict[str, float]
    exceptions: frozenset[str]
    curve: tuple[float, float, float]

    def automaton(self) -> ahocorasick.Automaton | None:
        """Finds terms, as (weight, how far back the term begins), and exceptions, as (None, how far back each of their words begins)."""
        if not self.weights:
            return None
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (weight, len(term)))
        for phrase in self.exceptions:
            found.add_word(phrase, (None, [len(phrase) - i for i, c in enumerate(phrase[:-1]) if c == " "]))
        found.make_automaton()
        return found

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ np.array(self.curve), -30, 30)))


def matched_weight(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Weight of all terms in a folded text that are not inside an exception."""
    terms, excused = {}, set()
    for end, (weight, back) in automaton.iter(folded):
        if weight is None:
            excused.update(end - b for b in back)
        else:
            terms[end - back] = weight
    return sum(w for start, w in terms.items() if start not in excused)


def features(texts: list[str | None], automaton: ahocorasick.Automaton | None) -> np.ndarray:
    """For each text: 1, the matched weight, and the matched weight for 100 words (logarithms)."""
    out = np.zeros((len(texts), 3))
    out[:, 0] = 1
    for i, text in enumerate(texts):
        if text and automaton is not None:
            folded = fold(text)
            weight = matched_weight(folded, automaton)
            if weight > 0:
                out[i, 1:] = math.log1p(weight), math.log1p(100 * weight / (20 + folded.count(" ")))
    return out


def _beginnings(text: str) -> set[str]:
    return {f" {w[:n]}" for w in set(fold(text).split()) for n in TERM_LENGTHS if len(w) >= n}


def _phrases(text: str, weights: dict[str, float]) -> set[str]:
    """Words of ``text`` that begin like a term, alone and with the word before, after, or both."""
    words, found = fold(text).split(" "), set()
    for i, w in enumerate(words):
        if w and any(f" {w[:n]}" in weights for n in TERM_LENGTHS):
            before, after = words[i - 1], words[i + 1]
            found |= {f" {w} "} | ({f" {before} {w} "} if before else set()) | ({f" {w} {after} "} if after else set())
            if before and after:
                found.add(f" {before} {w} {after} ")
    return found


def _surprise(a: int, of_a: int, b: int, of_b: int) -> float:
    """Log-likelihood ratio of two rates, a / of_a and b / of_b, against one common rate."""

    def log_likelihood(k: int, n: int, rate: float) -> float:
        return (k * math.log(rate) if k else 0.0) + ((n - k) * math.log(1 - rate) if n > k else 0.0)

    rate = (a + b) / (of_a + of_b)
    return log_likelihood(a, of_a, a / of_a) + log_likelihood(b, of_b, b / of_b) - log_likelihood(a, of_a, rate) - log_likelihood(b, of_b, rate)


def learn(texts: list[str], labels: list[int]) -> Lexicon:
    """Learn a lexicon from texts labelled 1 (toxic) or 0.

    A term must be over PURITY times as common in toxic texts as in others, and more so than chance
    explains, given how many beginnings compete.  Of nested terms the one that
    tells most counts, and of equals the longest.
    """
    toxic, clean = (list(dict.fromkeys(t for t, y in zip(texts, labels, strict=True) if bool(y) == kind)) for kind in (True, False))
    if not toxic or not clean:
        return Lexicon({}, frozenset(), (-4.0, 0.0, 0.0))
    in_toxic = Counter(b for t in toxic for b in _beginnings(t))
    in_toxic = {b: n for b, n in in_toxic.items() if n > 2}
    in_clean = Counter(b for t in clean for b in _beginnings(t) if b in in_toxic)
    odds = {b: math.log((n + 0.5) / len(toxic) * len(clean) / (in_clean[b] + 0.5)) for b, n in in_toxic.items()}
    needed = math.log(len(odds) + 1) + 4
    surprise = {b: _surprise(n, len(toxic), in_clean[b], len(clean)) for b, n in in_toxic.items() if odds[b] > math.log(PURITY)}
    good = sorted((b for b, x in surprise.items() if x >= needed), key=lambda b: (-surprise[b], -len(b), b))
    weights: dict[str, float] = {}
    for b in good:
        if not any(b.startswith(w) or w.startswith(b) for w in weights):
            weights[b] = round(odds[b], 3)
    phrases_clean, phrases_toxic = (Counter(p for t in group for p in _phrases(t, weights)) for group in (clean, toxic))
    exceptions = {p for p, n in phrases_clean.items() if p.count(" ") == 2 and n > phrases_toxic[p]}
    # A phrase must be as typical of clean texts as a term is of toxic ones.
    for p, n in phrases_clean.items():
        k = phrases_toxic[p]
        if p.count(" ") > 2 and (n + 0.5) / len(clean) > PURITY * (k + 0.5) / len(toxic) and _surprise(n, len(clean), k, len(toxic)) >= math.log(len(phrases_clean) + 1) + 4:
            exceptions.add(p)
    lexicon = Lexicon(weights, frozenset(exceptions), (0.0, 0.0, 0.0))
    x, y = features(toxic + clean, lexicon.automaton()), np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    curve = np.zeros(3)
    for _ in range(30):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        ridge = np.diag([1e-3, 0.02, 0.02]) * len(y) / 10
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ curve)
    return Lexicon(weights, frozenset(exceptions), tuple(curve.tolist()))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Lexicon:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``docs``; without labels nothing is toxic."""
    return learn(*labelled_texts(docs, labels, "toxic", per_class))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` (text and any other columns) with ``toxicity`` (replaced if present), from 0 to 1.

    Whole texts are matched.  Null, empty and blank texts get the score of a text without terms.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            score = lexicon.score(features(batch.column("text").to_pylist(), automaton))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "toxicity"])

    docs = docs.drop("toxicity")
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))
