"""Document quality from the text and from the site it comes from.

A logistic classifier on the look of the text (runs of letter, digit and punctuation classes,
repeated words and lines) gives each document its own evidence. Sites are judged by the documents
they hold, level by level (host, then section): a level's mean is shrunk toward that of the level
above, the more so the fewer documents it has, down to the global mean. How strongly is estimated
from the spread between sites (empirical Bayes). The document's evidence then updates the mean of
its site, without its own share in it. Everything about sites is a grouped sum.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from shopflow.llm.text import annotate
from shopflow.session import work_path
from shopflow.sources.tables import read_table

#: Labelled documents that the classifier is fitted on at most, about.
TRAINING_DOCS = 6000
BUCKETS = 512
RIDGE = 1.0

_CLASSES = {**dict.fromkeys(string.ascii_lowercase, 1), **dict.fromkeys(string.ascii_uppercase, 2),
            **dict.fromkeys(string.digits, 3), " ": 4, "\n": 5,
            **{c: 8 + i for i, c in enumerate(string.punctuation)}}
#: Bytes by class: letters, digits, white space, each punctuation mark, and non-ASCII (6).
_SHAPE = bytes(_CLASSES.get(chr(b), 7 if b < 128 else 6) for b in range(256))


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """One row per text: square roots of the shares of shape trigrams, and three ratios."""
    rows = np.zeros((len(texts), BUCKETS + 4))
    for row, text in zip(rows, texts):
        if not text:
            continue
        shape = np.frombuffer(text.translate(_SHAPE), dtype=np.uint8).astype(np.uint32)
        if len(shape) > 2:
            code = ((shape[:-2] * 41 + shape[1:-1]) * 41 + shape[2:]) * np.uint32(0x9E3779B1)
            counts = np.bincount(code >> np.uint32(23), minlength=BUCKETS)
            row[:BUCKETS] = np.sqrt(counts / len(code))
        words, lines = text.split(), text.split(b"\n")
        row[BUCKETS:] = (len(set(words)) / max(1, len(words)), len(set(lines)) / len(lines),
                         np.log1p(len(words)) / 10, 1)
    return rows


@dataclass
class Classifier:
    weights: np.ndarray
    base: float  # log-odds of the training labels

    def evidence(self, texts: list[bytes | None]) -> np.ndarray:
        """Log-likelihood ratio of good against bad."""
        return np.clip(text_features(texts) @ self.weights, -12, 12) - self.base


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 25) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - RIDGE * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most: int = TRAINING_DOCS) -> Classifier:
    """Fit on about ``most`` labelled documents, chosen by a hash of their id.

    Without both good and bad examples, the text says nothing.
    """
    known = labelled.where(F.col(label_col).isNotNull())
    total = known.count()
    place = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) / float(1 << 20)
    sample = known.where(place < min(1.0, most / max(1, total))).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
    fields = StructType()
    for i in range(BUCKETS + 4):
        fields.add(f"f{i}", DoubleType())
    table = annotate(sample, "text", fields, lambda: lambda t: list(text_features(t).T),
                     keep=["label"]).toPandas().to_numpy(dtype=np.float64)
    x, y = table[:, 1:], table[:, 0]
    if not 0 < y.sum() < len(y):
        return Classifier(np.zeros(BUCKETS + 4), 0.0)
    return Classifier(fit_logistic(x, y), float(np.log(y.mean() / (1 - y.mean()))))


def logit(p: Column) -> Column:
    bounded = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), p))
    return F.log(bounded / (1 - bounded))


def prior_strength(groups: DataFrame, good: str, n: str, parent: Column) -> float:
    """How many documents the parent's mean is worth, by the method of moments.

    Compares the spread of the groups' means around ``parent`` with what chance alone gives.
    """
    mean = F.col(good) / F.col(n)
    row = groups.where(F.col(n) > 1).agg(
        F.sum(F.col(n) * F.pow(mean - parent, 2)), F.sum(parent * (1 - parent)),
        F.sum(n), F.count(n)).first()
    if not row[3]:
        return 1.0
    between = (row[0] - row[1]) / row[2]
    chance = row[1] / row[3]
    return float(min(1e6, max(1.0, chance / between - 1))) if between > 0 else 1e6


def judge(spark: SparkSession, docs: DataFrame, labels: DataFrame, levels: list[str],
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          threshold: float = 0.5) -> DataFrame:
    """``doc_id, quality, kept, text_evidence, site_prior, site_docs`` of each document.

    ``levels`` names the columns of the site's levels, the broadest first; nulls form a site of
    their own. Labels count where they exist (the lowest, if an id has several); elsewhere a site
    is judged by its documents' expected quality. A null or empty text gives the evidence of an
    empty one. Rows that repeat an id are judged row by row.
    """
    path = work_path(spark, "quality")
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(
        F.col(id_col).alias("doc_id")).agg(F.min(label_col).cast("double").alias("label"))
    keys = [f"level_{i}" for i in range(len(levels))]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k)
                         for c, k in zip(levels, keys)])
    model = spark.sparkContext.broadcast(
        train(rows.join(known, "doc_id"), "doc_id", "text", "label"))
    annotate(rows, "text", StructType().add("text_evidence", DoubleType()),
             lambda: lambda texts: [model.value.evidence(texts)],
             keep=["doc_id", *keys]).write.parquet(f"{path}/evidence")
    base = model.value.base
    scored = spark.read.parquet(f"{path}/evidence").join(known, "doc_id", "left").withColumn(
        "own", F.coalesce("label", 1 / (1 + F.exp(-F.col("text_evidence") - base))))

    total = scored.agg(F.avg("own")).first()[0]
    sites = scored.groupBy(*keys).agg(F.sum("own").alias("good"), F.count(F.lit(1)).alias("n"))
    sites.write.parquet(f"{path}/sites")
    sites = spark.read.parquet(f"{path}/sites")
    prior = sites.select(*keys).withColumn("mean", F.lit(total if total is not None else 0.5))
    for depth in range(1, len(keys) + 1):
        level = keys[:depth]
        sums = sites.groupBy(*level).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        above = prior.groupBy(*level).agg(F.first("mean").alias("parent"))
        groups = sums.join(above, level)
        strength = prior_strength(groups, "good", "n", F.col("parent"))
        shrunk = groups.select(
            *level, "good", "n", "parent", F.lit(strength).alias("strength"),
            ((F.col("good") + strength * F.col("parent")) / (F.col("n") + strength)).alias("mean"))
        prior = sites.select(*keys).join(shrunk, level)
    others = ((F.col("good") - F.col("own") + F.col("strength") * F.col("parent"))
              / (F.col("n") - 1 + F.col("strength")))
    odds = logit(others) + F.col("text_evidence")
    return scored.join(prior, keys).select(
        "doc_id", (1 / (1 + F.exp(-odds))).alias("quality"),
        (odds >= float(np.log(threshold / (1 - threshold)))).alias("kept"),
        "text_evidence", others.alias("site_prior"), F.col("n").alias("site_docs"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, with its source as the host and its language as the section."""
    return judge(spark, read_table(spark, folder, "documents"),
                 read_table(spark, folder, "labels"), ["source", "lang"])
