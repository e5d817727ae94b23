"""Text quality by a few readable rules over statistics of a text.

A forest of small trees is grown on labelled texts. Every path from a root to a node is a rule, such as "few
different words and many symbols". A logistic model with a lasso penalty weighs the rules and
drops most of them. The others become one column expression, so scoring runs on built-in functions alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.staging import staged

_CONDITION = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text; a null text is an empty one, and an empty one has 0 everywhere."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    letters = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"\s+")
    lines = F.split(text, "\n")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / letters

    return {
        "words": F.regexp_count(text, F.lit(r"\S+")).cast("double"),
        "letters_per_word": F.length(text) / F.size(words),
        "symbols": share(r"[^\s\p{L}\p{N}]"),
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"\p{N}"),
        "different_words": F.when(text != "", F.size(F.array_distinct(words)) / F.size(words)).otherwise(0.0),
        "different_lines": F.when(text != "", F.size(F.array_distinct(lines)) / F.size(lines)).otherwise(0.0),
    }


@dataclass(frozen=True)
class Rule:
    """Holds for a text if all conditions (statistic, '<=' or '>', limit) do."""

    conditions: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        parts = (F.col(name) <= limit if sign == "<=" else F.col(name) > limit for name, sign, limit in self.conditions)
        return reduce(Column.__and__, parts).cast("double")


@dataclass(frozen=True)
class QualityModel:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self) -> Column:
        """The chance that a text is good, from columns with its statistics."""
        total = sum((rule.column() * rule.weight for rule in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_rules(trees: str, names: list[str]) -> list[Rule]:
    """The different rules of all trees, read from the forest's description, with the tightest limits of each statistic."""
    rules, path = {}, []
    for line in trees.splitlines():
        if match := _CONDITION.match(line):
            depth = len(match[1])
            path = [(at, condition) for at, condition in path if at < depth]
            path.append((depth, (names[int(match[2])], match[3], float(match[4]))))
            limits = {}
            for name, sign, limit in (condition for _, condition in path):
                tightest = min if sign == "<=" else max
                limits[name, sign] = tightest(limit, limits.get((name, sign), limit))
            rules[tuple(sorted((*of, limit) for of, limit in limits.items()))] = None
    return [Rule(conditions) for conditions in rules]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    trees: int = 20,
    depth: int = 3,
    penalty: float = 0.002,
    seed: int = 7,
) -> QualityModel:
    """Learn a model from ``labels`` (doc_id, quality 0 or 1) and the texts they name.

    It learns from at most ``max_rows`` labelled rows, those whose hashed ids come first. Rows without a label or
    id are left out. Without rows of both labels there are no rules, and every text scores 1, 0, or 0.5 if there are no rows at all.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    about = statistics(F.col("text"))
    # At most max_rows ids are sent to every task, so the texts need no shuffle.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = staged(rows.select(F.col("quality").cast("double").alias("quality"), *(c.alias(n) for n, c in about.items())), "quality")
    good, n = rows.agg(F.sum("quality"), F.count(F.lit(1))).first()
    if not good or good == n:
        return QualityModel((), 0.0 if not n else 20.0 if good else -20.0)

    # The sample is small, and models are fitted in many short rounds.
    rows = rows.coalesce(2)
    table = VectorAssembler(inputCols=list(about), outputCol="features").transform(rows)
    forest = RandomForestClassifier(
        labelCol="quality", numTrees=trees, maxDepth=depth, subsamplingRate=0.5, featureSubsetStrategy="onethird", seed=seed
    ).fit(table)
    rules = tree_rules(forest.toDebugString, list(about))
    table = rows.select("quality", *(rule.column().alias(f"rule{i}") for i, rule in enumerate(rules)))
    table = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="features").transform(table)
    lasso = LogisticRegression(labelCol="quality", elasticNetParam=1.0, regParam=penalty)
    model = lasso.fit(staged(table.select("quality", "features"), "quality").coalesce(2))
    weighed = zip(rules, model.coefficients.toArray().tolist())
    return QualityModel(tuple(Rule(r.conditions, w) for r, w in weighed if w), model.intercept)


def learns_from(doc_id: str = "doc_id") -> Column:
    """Whether a document's label may be learned from; the others are held out to measure the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0, F.lit(True))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document with a model learned from the labels that are not held out.

    Returns one row per input row: doc_id, held_out, score (0 to 1, higher for better texts) and predicted, 1
    from ``threshold`` on. Null texts are scored as empty ones. Other columns of either table are never read.
    """
    model = fit(docs, labels.where(learns_from()))
    used = {name for rule in model.rules for name, *_ in rule.conditions}
    about = {name: column for name, column in statistics(F.col("text")).items() if name in used}
    scored = docs.select("doc_id", *(c.alias(n) for n, c in about.items())).withColumn("score", model.score())
    held_out = (~learns_from()).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
