"""A text quality score from a sparse ensemble of readable rules.

Boosted trees over text statistics propose rules: every path from a root is a
conjunction such as ``repeated_words > 0.05 and upper <= 0.3``.  A logistic
regression with an L1 penalty keeps the few that carry the decision.  What is
left compiles to one Spark column expression, so scoring needs no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.common import WORD
from eventloom.session import reliable_checkpoint

#: Share of characters (or of words, for the first ones) that match a pattern.
PER_WORD = {"repeated_words": r"(?<!\S)(\S++)\s\1(?!\S)", "capitalized": r"(?<!\S)\p{Lu}", "ends_marked": r"[^\p{L}\p{N}\s](?!\S)"}
PER_CHAR = {"upper": r"\p{Lu}", "digits": r"[0-9]", "symbols": r"[^\p{L}\p{N}\s.,]", "stops": r"[.,]", "lines": r"\n"}
STATISTICS = ["words", "word_length", *PER_WORD, *PER_CHAR]

Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(text: Column) -> Column:
    """A struct of the statistics in STATISTICS; a null text has those of an empty one."""
    text = F.coalesce(text, F.lit(""))
    words, chars = F.regexp_count(text, F.lit(WORD)), F.length(text)
    per = lambda pattern, n: F.regexp_count(text, F.lit(pattern)) / F.greatest(n, F.lit(1))
    return F.struct(words.cast("double").alias("words"), (chars / F.greatest(words, F.lit(1))).alias("word_length"),
                    *[per(p, words).alias(name) for name, p in PER_WORD.items()], *[per(p, chars).alias(name) for name, p in PER_CHAR.items()])


def tree_rules(description: str) -> set[Rule]:
    """The rules of trees as Spark describes them: for every node below a root, the conditions on its path."""
    rules, path = set(), []
    for line in description.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if m:
            path = path[:len(path) - sum(depth >= len(m[1]) for depth, _ in path)]
            path.append((len(m[1]), (STATISTICS[int(m[2])], m[3] == ">", float(m[4]))))
            rules.add(tuple(sorted({condition for _, condition in path})))
        elif "Tree" in line:
            path = []
    return rules


@dataclass(frozen=True)
class QualityRules:
    """Log-odds of good quality: ``intercept`` plus the weight of each rule that holds."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: str) -> Column:
        """The probability as a column, from the name of a column made by ``text_statistics``."""
        odds = reduce(lambda a, b: a + b, [F.when(holds(rule, statistics), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.weights.items()],
                      F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def holds(rule: Rule, statistics: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{statistics}.{name}") > limit if above else F.col(f"{statistics}.{name}") <= limit
                                       for name, above, limit in rule])


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Every fifth document by the CRC-32 of its id is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def fit_quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, trees: int = 12, penalty: float = 0.0005) -> QualityRules:
    """Learn rules from ``labels`` (``doc_id``, ``quality`` 0 or 1) on at most about ``sample_rows`` documents.

    The sample is drawn by a hash of the id from the labelled documents that are
    not held out.  Without labels the score is 0.5 everywhere, with labels of one
    kind it is that label's.
    """
    known = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").cast("double").alias("label")))
    share = min(1.0, sample_rows / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    values = F.array(*[F.col(f"_s.{name}") for name in STATISTICS])
    # the drawn ids are few by the bound above; each round of the fits is a job, so their few statistics lie in few partitions
    rows = reliable_checkpoint(docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id"))
                               .select("_id", "label", text_statistics(F.col("text")).alias("_s"))
                               .repartition("_id").sortWithinPartitions("_id").coalesce(4))
    n, good = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        return QualityRules(0.0 if not n else 20.0 if good else -20.0, {})
    forest = GBTClassifier(maxIter=trees, maxDepth=3, maxBins=64, stepSize=0.3, seed=7).fit(rows.select("label", array_to_vector(values).alias("features")))
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return QualityRules(0.0, {})
    facts = F.array(*[holds(rule, "_s").cast("double") for rule in rules])
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(
        rows.select("label", array_to_vector(facts).alias("features")))
    return QualityRules(float(model.intercept), {rule: float(w) for rule, w in zip(rules, model.coefficients, strict=True) if w})


def score_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """The documents with ``score`` (0 to 1, higher is better), replacing a column of that name.

    Whole texts are scored; null and empty ones get the score of a text without
    words.  Each row is scored by its text alone, so repeated rows agree.
    """
    kept = [c for c in docs.columns if c != "score"]
    # as a generated row the statistics are computed once; Spark would put a plain column's expression into every rule and filter
    return docs.select(*kept, F.explode(F.array(text_statistics(F.col("text")))).alias("_stats")).select(*kept, rules.score("_stats").alias("score"))
