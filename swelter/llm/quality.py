"""Text quality scored by a sparse ensemble of rules.

Shallow trees over text statistics propose rules: every path from a root to a
node is a conjunction of threshold conditions. A logistic regression with an
L1 penalty gives most rules no weight; the rest compile into one Spark column
expression, so scoring needs no model at run time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swelter.llm.tables import read_table, stored, text_bytes

# Labelled rows the rules are fitted on, at most; drawn by a hash of the id.
FIT_ROWS = 20_000
TREES = 24
DEPTH = 3
PENALTY = 0.001
THRESHOLD = 0.3
# One in so many documents, by checksum of the id, is held out of all fitting.
HOLD_OUT = 5

STATISTICS = [
    "log_bytes", "log_words", "word_bytes", "upper_share", "digit_share", "high_byte_share", "space_share", "newline_share",
    "stop_share", "shout_share", "symbol_share", "bracket_share", "quote_share", "distinct_share", "common_share", "repeated_lines", "line_words",
]
#: Bytes counted together for each share of a text.
BYTE_GROUPS = {
    "digit_share": b"0123456789",
    "space_share": b" \t\r",
    "newline_share": b"\n",
    "stop_share": b".,;:",
    "shout_share": b"!?",
    "symbol_share": b"#$%&*+=@^_|~\\",
    "bracket_share": b"<>()[]{}/",
    "quote_share": b"\"'`",
}


def statistics_of(text: bytes) -> list[float]:
    """The values of ``STATISTICS`` for one text; all 0 if it is empty."""
    if not text:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    tally: dict[bytes, int] = {}
    for word in words:
        tally[word] = tally.get(word, 0) + 1
    n, spoken = len(text), max(1, len(words))
    letters = counts[65:91].sum() + counts[97:123].sum()
    own = {
        "log_bytes": math.log(n),
        "log_words": math.log(spoken),
        "word_bytes": sum(map(len, words)) / spoken,
        "upper_share": counts[65:91].sum() / max(1, letters),
        "high_byte_share": counts[128:].sum() / n,
        "distinct_share": len(tally) / spoken,
        "common_share": max(tally.values(), default=0) / spoken,
        "repeated_lines": 1 - len(set(lines)) / max(1, len(lines)),
        "line_words": math.log(spoken / max(1, len(lines))),
    } | {name: counts[list(group)].sum() / n for name, group in BYTE_GROUPS.items()}
    return [float(own[name]) for name in STATISTICS]


@F.pandas_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in STATISTICS]))
def text_statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([statistics_of(t) for t in texts], columns=STATISTICS)


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions (statistic, "<=" or ">", threshold) and its weight."""

    conditions: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def holds(self, statistics: str) -> Column:
        found = F.lit(True)
        for name, sign, threshold in self.conditions:
            value = F.col(f"{statistics}.{name}")
            found = found & (value <= threshold if sign == "<=" else value > threshold)
        return found


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept, in log-odds."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self, statistics: str) -> Column:
        """Probability of good quality, from a struct column of text statistics."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(statistics), F.lit(rule.weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_paths(description: str) -> Iterable[tuple[tuple[str, str, float], ...]]:
    """Conditions on the way to every node below the root, from the text form of fitted trees."""
    path: list[tuple[str, str, float]] = []
    for line in description.splitlines():
        found = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if "Tree" in line:
            base, path = None, []
        elif found:
            indent = len(found[1])
            base = indent if base is None else base
            del path[indent - base :]
            path.append((STATISTICS[int(found[2])], found[3], float(found[4])))
            yield tuple(path)


def fit_rules(rows: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> RuleEnsemble:
    """Fit on rows of ``statistics`` (struct) and ``label`` (0 or 1).

    Without rows of both labels there is nothing to learn: the score is then the
    share of label 1, or one half without any rows.
    """
    seen = rows.agg(F.count("*").alias("n"), F.sum("label").alias("good")).first()
    n, good = seen["n"], seen["good"] or 0
    if good in (0, n):
        share = (good + 1) / (n + 2)
        return RuleEnsemble(math.log(share / (1 - share)), ())
    ready = stored(rows.select(F.col("label").cast("double"), "statistics"), "labelled")
    vector = array_to_vector(F.array(*[F.col(f"statistics.{name}") for name in STATISTICS]))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=3, featureSubsetStrategy="onethird")
    grown = forest.fit(ready.select("label", vector.alias("features")))
    rules = [Rule(path) for path in dict.fromkeys(tree_paths(grown.toDebugString))]
    if not rules:
        return RuleEnsemble(math.log(good / (n - good)), ())
    fires = array_to_vector(F.array(*[rule.holds("statistics").cast("double") for rule in rules]))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60)
    fitted = lasso.fit(ready.select("label", fires.alias("features")))
    weighted = [Rule(r.conditions, float(w)) for r, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w]
    return RuleEnsemble(float(fitted.intercept), tuple(weighted))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from fitting."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % HOLD_OUT == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> RuleEnsemble:
    """Rules learned from labelled documents that are not held out.

    Rows without a label or an id are left aside.
    """
    usable = labels.where(~held_out(id_col) & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(fit_rows)
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id")  # fit_rows ids at most
    return fit_rules(rows.select("label", text_statistics("text").alias("statistics")))


def with_score(docs: DataFrame, ensemble: RuleEnsemble, score_col: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with the probability of good quality added; null texts score as empty ones."""
    measured = docs.withColumn("__statistics", text_statistics(text_bytes(text_col)))
    return measured.withColumn(score_col, ensemble.score("__statistics")).drop("__statistics")


def score_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, by rules learned from the labelled ones that are not held out."""
    docs = read_table(spark, source_dir, "documents")
    ensemble = train(docs, read_table(spark, source_dir, "labels"))
    scored = with_score(docs.select("doc_id", "text"), ensemble)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
