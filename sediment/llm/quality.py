"""Document quality by pairwise ranking.

A Bradley-Terry model gives every document a strength; the chance that one
document is preferred over another is the logistic function of the difference
of their strengths.  Strengths are linear in a few features of the whole text,
so the model is fitted on feature differences of preference pairs.  The cut
between accepted and rejected documents is a quantile of the strengths.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sediment.session import scratch_root

FEATURES = ("log_words", "word_length", "upper", "digits", "symbols", "distinct_words",
            "repeated_pairs", "stutter", "repeated_lines", "empty")

# Documents of the commoner mark in a group, and the least of the other.
_GROUP = 512
_FEWEST = 64
# Ranges of strength that are counted at a time to find the cut.
_BINS = 1000

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = True


def features(text: str | None) -> list[float]:
    """Length, character mix and repetition of one whole text.

    NULL, empty and all-blank texts have the single feature ``empty``.
    """
    words = (text or "").split()
    if not words:
        return [0.0] * (len(FEATURES) - 1) + [1.0]
    n = len(words)
    codes = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    visible = max(1, int(codes[33:].sum()))
    upper = int(codes[65:91].sum())
    letters = max(1, upper + int(codes[97:123].sum()))
    lines = [line for line in text.split("\n") if line]
    pairs = max(1, n - 1)
    return [
        np.log1p(n) / 10,
        min(20.0, visible / n) / 10,
        upper / letters,
        codes[48:58].sum() / visible,
        codes[_SYMBOLS].sum() / visible,
        np.log1p(len(set(words))) / np.log1p(n),
        1 - len(set(zip(words, words[1:]))) / pairs if n > 1 else 0.0,
        sum(map(eq, words, words[1:])) / pairs,
        1 - len(set(lines)) / len(lines),
        0.0,
    ]


def _all_features(texts: pa.Array) -> pa.Array:
    return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))


def text_features(text_col: Column) -> Column:
    """``features`` of every text in the column."""
    return F.arrow_udf(_all_features, "array<double>")(text_col)


def _slopes(weights: np.ndarray, good: np.ndarray, good_n: np.ndarray, bad: np.ndarray,
            bad_n: np.ndarray) -> np.ndarray:
    """Slope, curvature and weight, in one array, of the likelihood that every
    good document of a group is preferred over every bad one of it.  A good
    document weighs as much as it has copies, however many bad ones it meets."""
    lead = (good @ weights)[:, None] - (bad @ weights)[None, :]
    lose = 1 / (1 + np.exp(np.clip(lead, -30, 30)))
    pull = good_n[:, None] * (bad_n / bad_n.sum())[None, :] * lose
    bend = pull * (1 - lose)
    crossed = good.T @ bend @ bad
    slope = pull.sum(axis=1) @ good - pull.sum(axis=0) @ bad
    curve = (good.T * bend.sum(axis=1)) @ good + (bad.T * bend.sum(axis=0)) @ bad - crossed - crossed.T
    return np.concatenate([slope, curve.ravel(), [good_n.sum()]])


def fit_preferences(groups: DataFrame, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights that maximise the likelihood of the preferences in all
    ``groups`` (Newton's method).  Every step reads all groups; a task returns
    only its sums."""
    d = len(FEATURES)
    weights = np.zeros(d)
    for _ in range(steps):
        def summed(batches, weights=weights):
            total = np.zeros(d + d * d + 1)
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("good", "good_n", "bad", "bad_n"))):
                    good, good_n, bad, bad_n = (v.values.to_numpy(zero_copy_only=False) for v in row)
                    if len(good_n) and len(bad_n):
                        total += _slopes(weights, good.reshape(-1, d), good_n, bad.reshape(-1, d), bad_n)
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["total"])

        total = np.sum([r.total for r in groups.mapInArrow(summed, "total array<double>").collect()], axis=0)
        slope = total[:d] / total[-1] - ridge * weights
        curve = total[d:-1].reshape(d, d) / total[-1] + ridge * np.eye(d)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _strength(values: Column, weights, start: float = 0.0) -> Column:
    terms = F.zip_with(values, F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w)
    return F.aggregate(terms, F.lit(float(start)), lambda total, x: total + x)


def _grouped(vectors: DataFrame, kinds: dict[int, int]) -> DataFrame:
    """Good and bad documents dealt into groups of bounded size by a hash of
    their features.  Every document is in a group; those of a rare mark are in
    several, with their weight shared out, so that no group lacks them."""
    groups = max(1, max(kinds.values()) // _GROUP)
    spread = {mark: min(groups, math.ceil(groups * _FEWEST / n)) for mark, n in kinds.items()}
    times = F.when(F.col("mark") == 1, spread[1]).otherwise(spread[0])
    dealt = vectors.select("mark", "values", (F.col("n") / times).alias("n"),
                           F.explode(F.sequence(F.lit(1), times)).alias("turn")) \
        .withColumn("group", F.pmod(F.xxhash64("values") + F.col("turn"), F.lit(groups)))
    members = [F.sort_array(F.collect_list(F.when(F.col("mark") == mark, F.struct("values", "n")))).alias(name)
               for mark, name in ((1, "good"), (0, "bad"))]
    return dealt.groupBy("group").agg(*members).select(
        F.flatten("good.values").alias("good"), F.col("good.n").alias("good_n"),
        F.flatten("bad.values").alias("bad"), F.col("bad.n").alias("bad_n"))


def quantile_cut(strengths: DataFrame, mass: tuple[float, float], share: float) -> float:
    """The strength below which ``share`` of all documents lie, exactly.

    ``strengths`` has ``strength`` and the numbers of ``bad`` and ``good``
    documents there, which weigh ``mass`` each.  The range that holds the cut
    is narrowed until few strengths are left in it.  Between two strengths the
    cut lies midway.
    """
    low, high = strengths.agg(F.min("strength"), F.max("strength")).head()
    below, after = 0.0, high
    while True:
        inside = strengths.where(F.col("strength").between(low, high))
        few = inside.count() <= _BINS
        place = F.col("strength") if few else F.floor((F.col("strength") - low) / ((high - low) / _BINS))
        bins = inside.groupBy(place.alias("place")).agg(
            F.min("strength").alias("low"), F.max("strength").alias("high"),
            F.sum("bad").alias("bad"), F.sum("good").alias("good")).orderBy("place").collect()
        for k, found in enumerate(bins):
            through = below + found.bad * mass[0] + found.good * mass[1]
            if through >= share - 1e-9 or k + 1 == len(bins):
                break
            below = through
        after = bins[k + 1].low if k + 1 < len(bins) else after
        low, high = found.low, found.high
        if low == high:
            return (low + after) / 2 if through <= share + 1e-9 else low


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the strength at which documents are accepted."""

    weights: tuple[float, ...]
    cut: float

    def score(self, text_col: Column) -> Column:
        """Chance that the document is preferred over one exactly at the cut:
        0 to 1, and at least 0.5 for accepted documents."""
        return 1 / (1 + F.exp(-_strength(text_features(text_col), self.weights, -self.cut)))


def fit(labelled: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> QualityModel:
    """Learn from all documents marked good (1) or bad (0) in ``labels``.

    Equal features of one mark are kept once, with their number.  Good and bad
    documents are compared within groups.  The cut is the quantile of all their
    strengths at the share of bad documents in all of ``labels``.  With one
    mark missing every document scores 0.5.
    """
    spark = labelled.sparkSession
    marks = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("mark"))
    root = scratch_root(spark, "quality")
    # Features are small, so they and not the texts are moved to the marks.
    labelled.select(F.col(id_col).alias("_id"), text_features(F.col(text_col)).alias("values")) \
        .join(marks, "_id").groupBy("mark", "values").agg(F.count(F.lit(1)).alias("n")) \
        .write.parquet(f"{root}/vectors")
    vectors = spark.read.parquet(f"{root}/vectors")
    found = {r.mark: r for r in vectors.groupBy("mark").agg(
        F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("documents")).collect()}
    if len(found) < 2:
        return QualityModel((0.0,) * len(FEATURES), 0.0)
    _grouped(vectors, {mark: r.kinds for mark, r in found.items()}).write.parquet(f"{root}/groups")
    weights = fit_preferences(spark.read.parquet(f"{root}/groups"))
    share = marks.agg(F.avg(1 - F.col("mark"))).head()[0]
    vectors.groupBy(_strength(F.col("values"), weights).alias("strength")).agg(
        *[F.sum(F.when(F.col("mark") == mark, F.col("n")).otherwise(0)).alias(name)
          for mark, name in ((0, "bad"), (1, "good"))]).write.parquet(f"{root}/strengths")
    cut = quantile_cut(spark.read.parquet(f"{root}/strengths"),
                       (share / found[0].documents, (1 - share) / found[1].documents), share)
    return QualityModel(tuple(float(w) for w in weights), float(cut))
