"""Folds and groups of labelled rows, for fitting small models on all of them."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows and characters in a group, and the rows of each label it should have.
_GROUP = 4000
_VOLUME = 1 << 24
_FEWEST = 50
_UNIT = 1 << 24


def id_remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus`` (a NULL id counts as
    empty text).  Splits rows into folds that do not depend on row order."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % modulus


def mean_model(labelled: DataFrame, id_col: str, text_cols: list[str], label_col: str,
               train: Callable[[pa.Table, list], np.ndarray]) -> tuple[list, np.ndarray | None]:
    """All labels in order, and the mean of the models fitted on groups of rows.

    Every row with texts and a label is in a group, dealt by a hash of id and
    texts.  Rows of a rare label are in several, so that each group knows all
    labels.  ``train`` gets a group (text columns and ``label``, in order) and
    the labels, and returns its model as a flat array of weights.  Without
    rows there is no model.
    """
    columns = [F.col(c) for c in text_cols]
    usable = labelled.select(F.col(id_col).alias("_id"), *columns, F.col(label_col).alias("label")) \
        .dropna(subset=[*text_cols, "label"])
    found = usable.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.length(F.concat(*columns))).alias("volume")).collect()
    if not found:
        return [], None
    labels = sorted(r.label for r in found)
    groups = 1 + max(sum(r.n for r in found) // _GROUP, sum(r.volume for r in found) // _VOLUME)
    times = F.lit(1)
    for r in found:
        spread = min(groups, math.ceil(groups * _FEWEST / r.n))
        if spread > 1:
            times = F.when(F.col("label") == F.lit(r.label), spread).otherwise(times)
    order = [(c, "ascending") for c in [*text_cols, "label"]]

    def fitted(group: pa.Table) -> pa.Table:
        weights = train(group.select([*text_cols, "label"]).sort_by(order), labels)
        # Whole numbers add up to the same sum in any order.
        return pa.table({"place": np.arange(len(weights), dtype=np.int32),
                         "weight": np.rint(weights * _UNIT).astype(np.int64)})

    total = usable.select("*", F.explode(F.sequence(F.lit(1), times)).alias("turn")) \
        .withColumn("group", F.pmod(F.xxhash64("_id", *columns) + F.col("turn"), F.lit(groups))) \
        .groupBy("group").applyInArrow(fitted, "place int, weight long") \
        .groupBy("place").agg((F.sum("weight") / F.count("weight")).alias("weight")).toArrow().sort_by("place")
    return labels, total["weight"].to_numpy() / _UNIT
