"""Text quality by a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts. Each path from a root
to a node is a rule, a conjunction of bounds on the statistics. A logistic model
with lasso penalty weighs the rules and drops most of them; the rest compile
into one Spark column expression that scores any text without Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import WHITE_SPACE, split_words, table
from starforge.session import materialize

ACCEPTED = 0.3
TREES = 20
DEPTH = 3
LASSO = 0.001
MAX_LABELLED_ROWS = 10_000
FOLDS = 5
STATISTICS = (
    "words", "word_length", "symbols", "bars", "shouts", "capitals", "digits", "stops", "distinct_words", "repeated_lines", "line_words",
)


@dataclass(frozen=True)
class Rule:
    """Bounds that all hold: (statistic, whether it is above, threshold)."""

    bounds: tuple[tuple[str, bool, float], ...]

    def column(self, stats: str) -> Column:
        tests = [F.col(f"{stats}.{n}") > t if above else F.col(f"{stats}.{n}") <= t for n, above, t in self.bounds]
        return reduce(lambda a, b: a & b, tests)

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        return np.logical_and.reduce([(rows[n] > t) if above else (rows[n] <= t) for n, above, t in self.bounds])


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def column(self, stats: str) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(rule.column(stats), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def with_statistics(docs: DataFrame, name: str = "_stats") -> DataFrame:
    """``docs`` with a struct of the statistics of its text; all are 0 for a null or blank text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    parts = docs.withColumn("_parts", F.struct(split_words(text).alias("words"), lines.alias("lines")))
    words, lines = F.col("_parts.words"), F.col("_parts.lines")
    n_words, size = F.size(words), F.char_length(text)
    number = lambda letters: size - F.char_length(F.translate(text, letters, ""))
    per = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))
    values = {
        "words": n_words.cast("double"),
        "word_length": per(F.char_length(F.array_join(words, "")), n_words),
        "symbols": per(number("#*$%&<>@^~{}[]\\"), n_words),
        "bars": per(number("|"), n_words),
        "shouts": per(number("!?"), n_words),
        "capitals": per(number("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), size),
        "digits": per(number("0123456789"), size),
        "stops": per(number(".,;:"), n_words),
        "distinct_words": per(F.size(F.array_distinct(words)), n_words),
        "repeated_lines": per(F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines)),
        "line_words": per(n_words, F.size(lines)),
    }
    return parts.withColumn(name, F.struct(*[values[n].alias(n) for n in STATISTICS])).drop("_parts")


def held_out() -> Column:
    """One document in five, by checksum of its id, is never learned from; rows without an id neither."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))


def _tree_rules(node, path: tuple[tuple[str, bool, float], ...], out: set[Rule]) -> None:
    if path:
        out.add(Rule(path))
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        name, threshold = STATISTICS[split.featureIndex()], split.threshold()
        _tree_rules(node.leftChild(), (*path, (name, False, threshold)), out)
        _tree_rules(node.rightChild(), (*path, (name, True, threshold)), out)


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and sparse weights of a logistic model, by accelerated proximal gradient steps."""
    x = np.column_stack([np.ones(len(x)), x])
    size = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(x)
        new = ahead - size * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - size * penalty, 0)
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return float(weights[0]), weights[1:]


def fit(labelled: DataFrame, most_rows: int = MAX_LABELLED_ROWS) -> RuleModel:
    """``labelled`` has (doc_id, _stats, quality 0 or 1). With one class or no rows at all, the score is constant.

    At most ``most_rows`` rows are used, the first by hash of their id. The
    trees are grown by Spark ML on these rows; the lasso runs on the driver.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    rows = labelled.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("quality"), "_stats.*")
    rows = rows.orderBy(F.xxhash64("doc_id"), "quality", *STATISTICS).limit(most_rows).drop("doc_id").toPandas()
    n, good = len(rows), float(rows["quality"].sum())
    constant = RuleModel(math.log((good + 1) / (n - good + 1)), ())
    if good in (0, n):
        return constant
    table_ = labelled.sparkSession.createDataFrame(rows).coalesce(1)
    table_ = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(table_)
    forest = RandomForestClassifier(labelCol="quality", numTrees=TREES, maxDepth=DEPTH, seed=1, featureSubsetStrategy="onethird")
    rules: set[Rule] = set()
    for tree in forest.fit(table_).trees:
        _tree_rules(tree._java_obj.rootNode(), (), rules)
    ordered = sorted(rules, key=lambda r: r.bounds)
    if not ordered:
        return constant
    holds = np.column_stack([r.holds(rows) for r in ordered]).astype(float)
    intercept, weights = lasso_logistic(holds, rows["quality"].to_numpy(), LASSO)
    return RuleModel(intercept, tuple((r, float(w)) for r, w in zip(ordered, weights) if w))


def fit_documents(docs: DataFrame, labels: DataFrame, most_rows: int = MAX_LABELLED_ROWS) -> RuleModel:
    """Learn from the labels of ``docs`` (doc_id, text) that are not held out.

    The sample is drawn from ids alone, so only its own texts are measured.
    """
    known = labels.select("doc_id", "quality").where(~held_out() & F.col("quality").isin(0, 1)).distinct()
    present = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = materialize(present.orderBy(F.xxhash64("doc_id"), "quality").limit(most_rows), "labelled-sample")
    return fit(with_statistics(docs.select("doc_id", "text").join(sample, "doc_id")), most_rows)


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that score below ``ACCEPTED``, columns unchanged."""
    model = fit_documents(docs, labels)
    return with_statistics(docs).where(model.column("_stats") >= ACCEPTED).select(*docs.columns)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return doc_id, held_out, score and predicted per row of ``docs``."""
    model = fit_documents(docs, labels)
    measured = with_statistics(docs.select("doc_id", "text"))
    scored = measured.select("doc_id", held_out().alias("held_out"), model.column("_stats").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the documents table, learned from the labels table."""
    return score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
