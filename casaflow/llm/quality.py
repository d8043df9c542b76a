"""Text quality by a sparse ensemble of rules.

A forest of shallow trees is grown on statistics of labelled texts.  Every
path from a root to a node is a rule, a conjunction of thresholds.  A logistic
regression with an L1 penalty then gives most rules the weight 0.  The few
that are left become one column expression, so scoring is plain SQL, and a
score can be read off its rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One threshold: (statistic, at most?, value).
Threshold = tuple[str, bool, float]
PREDICATE = re.compile(r"(If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def statistics(text: Column) -> dict[str, Column]:
    """Figures about a whole text that its quality shows in; null is empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    lines = F.split(text, "\n")

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    n_words = F.greatest(F.size(words), F.lit(1))
    n_chars = F.greatest(F.length(text), F.lit(1))
    return {
        "words": F.size(words).cast("double"),
        "characters_per_word": n_chars / n_words,
        "words_per_line": n_words / F.size(lines),
        "new_words": F.size(F.array_distinct(words)) / n_words,
        "new_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "capitals": count(r"\p{Lu}") / n_chars,
        "digits": count("[0-9]") / n_chars,
        "symbols": count(r"[^\p{L}\p{M}\p{N}\s.,;:'\"()?-]") / n_words,
        "stops": count(r"[.?](?=\s|$)") / n_words,
    }


@dataclass
class RuleModel:
    """Weighted rules; ``bias`` is the log-odds of a text that meets none."""

    bias: float
    rules: list[tuple[tuple[Threshold, ...], float]] = field(default_factory=list)

    def score(self) -> Column:
        """The probability of label 1, from columns named like the statistics."""
        total = F.lit(float(self.bias))
        for rule, weight in self.rules:
            total = total + F.when(holds(rule), F.lit(float(weight))).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Threshold, ...]) -> Column:
    met = F.lit(True)
    for name, at_most, value in rule:
        met = met & (F.col(name) <= value if at_most else F.col(name) > value)
    return met


def tree_paths(description: str, names: list[str]) -> list[tuple[Threshold, ...]]:
    """The distinct rules in a forest's printed form, where each node stands
    one column further in than its parent."""
    rules: dict[tuple[Threshold, ...], None] = {}
    path: list[tuple[int, Threshold]] = []
    for line in description.splitlines():
        if found := PREDICATE.search(line):
            depth = len(line) - len(line.lstrip())
            path = [p for p in path if p[0] < depth]
            at_most = found[3] == "<="
            path.append((depth, (names[int(found[2])], at_most, float(found[4]))))
            rules[tuple(sorted(t for _, t in path))] = None
        elif "Tree" in line:
            path = []
    return [*rules]


def learn_rules(
    labelled: DataFrame,
    names: list[str],
    label_col: str = "label",
    trees: int = 20,
    depth: int = 3,
    penalty: float = 0.002,
) -> RuleModel:
    """Fit a rule ensemble to rows with the statistics ``names`` and a label
    of 0 or 1.  Without both labels the score is constant: the label there is,
    or one half."""
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(label_col).cast("double").alias("label"),
        *names,
        array_to_vector(F.array(*[F.col(n).cast("double") for n in names])).alias("features"),
    )
    seen = {r["label"] for r in rows.select("label").distinct().collect()}
    if len(seen) < 2:
        return RuleModel({frozenset(): 0.0, frozenset([1.0]): 10.0}.get(frozenset(seen), -10.0))
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=5
    )
    paths = tree_paths(forest.fit(rows).toDebugString, names)
    met = F.array(*[holds(rule).cast("double") for rule in paths])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60)
    fitted = lasso.fit(rows.select("label", array_to_vector(met).alias("features")))
    weights = [(r, w) for r, w in zip(paths, fitted.coefficients, strict=True) if w]
    return RuleModel(fitted.intercept, weights)
