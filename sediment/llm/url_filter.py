"""URL filtering: explicit host and path rules, and a learned verdict elsewhere.

The learned part is a logistic regression on hashed character n-grams of host
and path, trained on groups of labelled URLs in parallel and averaged.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sediment.llm.folds import mean_model

_SLOT_BITS = 16
_SIZES = (2, 3, 4)


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z
    lower-cased; empty for a NULL URL or one without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty where the host is."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, url.substr(at + 3, F.length(url))), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """Struct of the longest rule that fits and its verdict, or NULL.

    A rule is a host followed by the start of a path, like ``example.org/es/``.
    It fits that host and all its subdomains.
    """
    known = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"),
                      F.lit(rule.partition("/")[0]).alias("host"),
                      F.lit("".join(rule.partition("/")[1:])).alias("path"))
             for rule, verdict in sorted(rules.items(), key=lambda r: (-len(r[0]), r[0]))]
    fitting = F.filter(F.array(*known), lambda rule: path.startswith(rule["path"]) & F.concat(
        F.lit("."), host).endswith(F.concat(F.lit("."), rule["host"])))
    return F.get(fitting, F.lit(0))


def ngram_slots(host: str, path: str) -> np.ndarray:
    """Hash slots of all character n-grams of a host and a path, kept apart."""
    slots = []
    for kind, part in enumerate((host, path)):
        data = np.frombuffer(f"^{part}$".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        for size in _SIZES:
            n = len(data) - size + 1
            if n > 0:
                mixed = np.full(n, 2 * size + kind, np.uint32)
                for k in range(size):
                    mixed = (mixed ^ data[k:k + n]) * np.uint32(0x9E3779B1)
                slots.append(mixed >> np.uint32(32 - _SLOT_BITS))
    return np.concatenate(slots) if slots else np.zeros(0, np.uint32)


@dataclass(frozen=True)
class UrlModel:
    """Weight of every n-gram slot towards the verdict ``block``."""

    weights: np.ndarray = field(repr=False)
    bias: float = 0.0

    def block_chance(self, host: Column, path: Column) -> Column:
        model = self

        def chances(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            out = np.empty(len(hosts))
            for k, (h, p) in enumerate(zip(hosts.to_pylist(), paths.to_pylist())):
                slots = ngram_slots(h or "", p or "")
                total = model.weights[slots].sum() / np.sqrt(len(slots) or 1)
                out[k] = 1 / (1 + np.exp(-np.clip(total + model.bias, -50, 50)))
            return pa.array(out)

        return F.arrow_udf(chances, "double")(host, path)


def train(examples: list[tuple[str, str, int]], epochs: int = 12, rate: float = 0.5,
          shrink: float = 1e-6, seed: int = 3) -> UrlModel:
    """Fit on (host, path, 1 for block or 0 for allow) by stochastic gradient
    descent.  Without examples every URL has an even chance."""
    weights, bias = np.zeros(1 << _SLOT_BITS), 0.0
    rows = [(*np.unique(ngram_slots(host, path), return_counts=True), y)
            for host, path, y in examples]
    rows = [(slots, counts / np.sqrt(counts.sum() or 1), y) for slots, counts, y in rows]
    draw = np.random.default_rng(seed)
    for epoch in range(epochs):
        pace = rate / (1 + epoch)
        for k in draw.permutation(len(rows)):
            slots, values, y = rows[k]
            total = np.clip(weights[slots] @ values + bias, -50, 50)
            error = 1 / (1 + np.exp(-total)) - y
            weights[slots] -= pace * (error * values + shrink * weights[slots])
            bias -= pace * 0.1 * error
    return UrlModel(weights, float(bias))


def fit(labelled: DataFrame, host_col: str = "host", path_col: str = "path",
        verdict_col: str = "verdict", id_col: str = "page_id") -> UrlModel:
    """Learn from every URL that has a verdict."""

    def weights(rows: pa.Table, verdicts: list[str]) -> np.ndarray:
        model = train([(host, path, int(verdict == "block"))
                       for host, path, verdict in zip(*(c.to_pylist() for c in rows.columns))])
        return np.append(model.weights, model.bias)

    _, found = mean_model(labelled, id_col, [host_col, path_col], verdict_col, weights)
    return train([]) if found is None else UrlModel(found[:-1], float(found[-1]))


def judge(pages: DataFrame, rules: dict[str, str], model: UrlModel | None = None,
          id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, fitting rule and verdict (allow or block) of every URL.

    ``rules`` maps each rule to its verdict.  URLs that no rule fits get the
    model's verdict.  Without a given model, one is trained on the URLs that
    the rules settle.
    """
    urls = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"),
                        path_of(F.col(url_col)).alias("path"))
    ruled = urls.withColumn("fitting", matching_rule(F.col("host"), F.col("path"), rules)) \
        .select(id_col, "host", "path", "fitting.rule", "fitting.verdict")
    if model is None:
        model = fit(ruled, id_col=id_col)
    chance = model.block_chance(F.col("host"), F.col("path"))
    return ruled.withColumn("block_chance", chance).withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("block_chance") >= 0.5, "block")
                              .otherwise("allow")))
