"""Toxicity scores from a learned lexicon, matched despite misspellings and read in context.

Labelled documents give a lexicon of words and word beginnings that mark toxic
texts. A trie of the lexicon is intersected with a Levenshtein automaton, so that
one pass over a word's letters tells whether it is an entry or within one edit of one. Each match
counts as quoted or as open abuse by the words around it, and a logistic model turns
the counts into a score.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.caches import held
from loglens.llm.staging import staged, unused_names

_MARKS = string.punctuation + "“”„«»‘’‚‹›…"
_OPENING, _CLOSING = ('"', "“", "„", "«", "‘", "‹"), ('"', "”", "“", "»", "’", "›")
#: What a word can be: no entry, an entry, a misspelled entry, or a word with a beginning from the lexicon.
NONE, EXACT, MISSPELLED, BEGINNING = range(4)


class LexiconAutomaton:
    """The intersection of a lexicon trie with a Levenshtein automaton, made deterministic as it is used.

    An entry that ends in '*' matches words that begin with it. The others match
    words within one edit, if they have at least ``fuzzy_from`` letters.
    """

    def __init__(self, lexicon: Sequence[str], fuzzy_from: int = 5) -> None:
        self._next: list[dict[str, int]] = [{}]
        self._end: list[int] = [0]  # per node: 1 a word, 2 a word that may be misspelled, 4 a beginning
        for entry in lexicon:
            node = 0
            for letter in entry.removesuffix("*"):
                if letter not in self._next[node]:
                    self._next[node][letter] = len(self._next)
                    self._next.append({})
                    self._end.append(0)
                node = self._next[node][letter]
            self._end[node] |= 4 if entry.endswith("*") else 1 | 2 * (len(entry) >= fuzzy_from)
        start = self._closed({(0, 0)})
        self._states, self._numbers = [start], {start: 0}
        self._moves: dict[tuple[int, str], int] = {}

    def _closed(self, places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add the places reached by leaving out a letter of the entry."""
        return frozenset(places | {(n, 1) for node, edits in places if not edits for n in self._next[node].values()})

    def _move(self, state: int, letter: str) -> int:
        there = set()
        for node, edits in self._states[state]:
            if letter in self._next[node]:
                there.add((self._next[node][letter], edits))
            if not edits:
                there |= {(node, 1), *((n, 1) for n in self._next[node].values())}
        closed = self._closed(there)
        if closed not in self._numbers:
            self._numbers[closed] = len(self._states)
            self._states.append(closed)
        self._moves[state, letter] = self._numbers[closed]
        return self._numbers[closed]

    def match(self, word: str) -> int:
        """EXACT, BEGINNING, MISSPELLED or NONE, the first that holds."""
        state, begins = 0, False
        for letter in word:
            move = self._moves.get((state, letter))
            state = self._move(state, letter) if move is None else move
            places = self._states[state]
            if not places:
                return BEGINNING if begins else NONE
            begins = begins or any(not edits and self._end[node] & 4 for node, edits in places)
        ends = [(edits, self._end[node]) for node, edits in self._states[state]]
        if any(not edits and end & 1 for edits, end in ends):
            return EXACT
        return BEGINNING if begins else MISSPELLED if any(end & 2 for _, end in ends) else NONE


class _Words(dict):
    """What each word is, found when first met."""

    def __init__(self, automaton: LexiconAutomaton) -> None:
        self._automaton = automaton

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        kind = self._automaton.match(word.strip(_MARKS))
        if len(word) <= 64:
            self[word] = kind
        return kind


def _known_words(lexicon: tuple[str, ...]) -> _Words:
    """The words of this process, so that later tasks know those of earlier ones."""
    return held(("toxicity", lexicon), lambda: _Words(LexiconAutomaton(lexicon)))


def _quoted(words: list[str], at: int, window: int) -> bool:
    """Whether quotation marks open before word ``at`` and close behind it, within ``window`` words."""
    before = next((w for w in reversed(words[max(0, at - window) : at + 1]) if w.startswith(_OPENING)), None)
    return before is not None and any(w.rstrip(".,;:!?").endswith(_CLOSING) for w in words[at : at + window + 1])


def features(text: str | None, known: _Words, window: int) -> list[float]:
    """Open matches of each kind, quoted ones, different words among the open ones, and their share of the text."""
    words = (text or "").lower().split()
    counts, quoted, different = [0, 0, 0, 0], 0, set()
    for at, kind in enumerate(map(known.__getitem__, words)):
        if kind:
            if _quoted(words, at, window):
                quoted += 1
            else:
                counts[kind] += 1
                different.add(words[at])
    share = 100 * (counts[EXACT] + counts[BEGINNING]) / max(1, len(words))
    return [*np.log1p([*counts[1:], quoted, len(different), share]).tolist(), 1.0]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: tuple[str, ...]
    weights: tuple[float, ...]
    window: int


def _beginnings(words: Column, letters: int) -> Column:
    return F.transform(words, lambda w: F.concat(F.substring(w, 1, letters), F.lit("*")))


def telling_terms(rows: DataFrame, least_gain: float) -> list[tuple[str, float]]:
    """Terms whose presence says most about the label ``toxic`` of a ``text``, with the log-likelihood ratio of each, best first.

    Terms are words of any length and the beginnings of those with more than three letters, which end in '*'. All
    terms of at least ``least_gain`` count that mark toxic texts. Their number grows with the rows, so pass a bounded table.
    """
    toxic, clean = rows.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not toxic or not clean:
        return []
    words = F.filter(F.array_distinct(F.split(F.lower("text"), r"[\s\p{Punct}]+")), lambda w: w != "")
    longer = F.filter(words, lambda w: F.length(w) > 3)
    terms = F.array_distinct(F.concat(words, *(_beginnings(longer, k) for k in range(4, 8))))
    counts = rows.select("toxic", F.explode(terms).alias("term")).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    a, b, all_rows = F.col("a"), F.col("b"), toxic + clean

    def part(seen: Column, total: Column | int, share: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (total * share))).otherwise(0.0)

    share = (a + b) / all_rows
    with_term = part(a, toxic, share) + part(b, clean, share)
    gain = 2 * (with_term + part(toxic - a, toxic, 1 - share) + part(clean - b, clean, 1 - share))
    telling = counts.where(a / toxic > 4 * b / clean).withColumn("gain", gain).where(F.col("gain") >= least_gain)
    return [(r.term, r.gain) for r in telling.orderBy(F.desc("gain"), "term").collect()]


def _without_vague(terms: list[tuple[str, float]]) -> list[str]:
    """Leave out beginnings that tell hardly more than a longer term inside them: they would only match unrelated words."""
    best_inside: dict[str, float] = {}
    for term, gain in terms:
        for k in range(4, len(term.removesuffix("*"))):
            beginning = term[:k] + "*"
            best_inside[beginning] = max(gain, best_inside.get(beginning, 0.0))
    return [t for t, gain in terms if best_inside.get(t, 0.0) < 0.95 * gain]


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic model with a squared penalty on all but the last, by Newton's method."""
    weights, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) + ridge @ weights
        weights -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, gradient)
    return weights


def _text_features(lexicon: Sequence[str], window: int) -> Column:
    """The features of the column ``text``."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _known_words(tuple(lexicon))
        for texts in batches:
            yield pa.array([features(t.as_py(), known, window) for t in texts], pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(F.col("text").cast("string"))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    least_gain: float = 15.0,
    window: int = 8,
) -> ToxicityModel:
    """Learn a model from ``labels`` (doc_id, toxic 0 or 1) and the texts they name.

    It learns from at most ``max_rows`` labelled rows, those whose hashed ids come first. All terms in them with a
    log-likelihood ratio of ``least_gain`` enter the lexicon. Rows without a label or id are left out. Without rows of both labels the
    lexicon is empty and the model gives every text the share of toxic rows.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # At most max_rows ids are sent to every task, so the texts need no shuffle.
    rows = staged(texts.join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int")), "toxicity")
    lexicon = _without_vague(telling_terms(rows, least_gain))
    learned = rows.select("toxic", _text_features(lexicon, window).alias("features")).collect()
    x = np.array([r.features for r in learned]).reshape(len(learned), 7)
    weights = _logistic(x, np.array([r.toxic for r in learned], float)) if learned else np.zeros(7)
    return ToxicityModel(tuple(lexicon), tuple(weights.tolist()), window)


def with_score(docs: DataFrame, model: ToxicityModel, name: str = "toxicity_score") -> DataFrame:
    """Add a column ``name`` (0 to 1) to every document, from its whole text; a null text is scored as one without words."""
    (features,) = unused_names(docs, "toxicity_features")
    found = docs.withColumn(features, _text_features(model.lexicon, model.window))
    total = sum((F.col(features)[i] * w for i, w in enumerate(model.weights)), F.lit(0.0))
    return found.withColumn(name, 1 / (1 + F.exp(-total))).drop(features)


def learns_from(doc_id: str = "doc_id") -> Column:
    """Whether a document's label may be learned from; the others are held out to measure the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 != 1, F.lit(True))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every document with a model learned from the labels that are not held out.

    Returns one row per input row: doc_id, held_out, score and predicted, 1 from ``threshold`` on.
    Other columns of either table are never read.
    """
    scored = with_score(docs.select("doc_id", "text"), fit(docs, labels.where(learns_from())))
    return scored.select(
        "doc_id",
        (~learns_from()).alias("held_out"),
        F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= threshold).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, in all their columns.

    Documents with a null or empty text or without an id are scored like any other. An empty table stays empty.
    """
    (score,) = unused_names(docs, "toxicity_score")
    scored = with_score(docs, fit(docs, labels.where(learns_from())), score)
    return scored.where(F.col(score) < threshold).select(docs.columns)
