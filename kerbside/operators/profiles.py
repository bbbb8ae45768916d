"""Additive profiles: a value as an overall mean plus effects of groups, each shrunk towards zero.

Effects are fitted one after the other on what the earlier ones leave. A group's mean is trusted as far as
its size and the spread between groups allow; so a site with a few noisy hours hardly departs from the city.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.joins import bounded_broadcast


@dataclass
class Profile:
    """A fitted profile: the overall mean and, per list of key columns, a table of effects."""

    mean: float
    effects: list[tuple[list[str], DataFrame]]

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """Adds ``name``; groups that were not seen count as average ones. ``rows`` has all key columns."""
        names = [f"_effect_{i}" for i in range(len(self.effects))]
        for column, (keys, effect) in zip(names, self.effects):
            rows = rows.join(effect.withColumnRenamed("effect", column), keys, "left")
        total = reduce(Column.__add__, [F.coalesce(column, F.lit(0.0)) for column in names], F.lit(self.mean))
        return rows.withColumn(name, total).drop(*names)


def shrunk_effect(rows: DataFrame, keys: list[str], left: Column) -> DataFrame:
    """``keys`` and ``effect``: each group's mean of ``left``, times the share of its spread that is not noise.

    The noise within groups and the true spread between them are estimated from the sums of squares.
    """
    groups = rows.groupBy(*keys).agg(F.count(left).alias("n"), F.avg(left).alias("m"),
                                     (F.var_pop(left) * F.count(left)).alias("inside"))
    t = groups.agg(F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum("inside").alias("inside"),
                   F.sum(F.col("n") * F.col("m") * F.col("m")).alias("between")).first()
    noise = t["inside"] / (t["n"] - t["groups"]) if t["n"] and t["n"] > t["groups"] else float("inf")
    spread = max(0.0, (t["between"] - t["groups"] * noise) / t["n"]) if noise < float("inf") else 0.0
    if spread == 0.0:
        return groups.select(*keys, F.lit(0.0).alias("effect"))
    return groups.select(*keys, (F.col("m") * F.col("n") * spread / (F.col("n") * spread + noise)).alias("effect"))


def fit_profile(rows: DataFrame, value: str, levels: list[list[str]]) -> Profile | None:
    """Fit the overall mean and one effect per list of key columns; None without rows.

    ``rows`` is read once per level: pass a written table.
    """
    mean = rows.agg(F.avg(value)).first()[0]
    if mean is None:
        return None
    profile = Profile(mean, [])
    for keys in levels:
        fitted = profile.predict(rows, "_fitted")
        effect = shrunk_effect(fitted, keys, F.col(value) - F.col("_fitted"))
        profile.effects.append((keys, bounded_broadcast(effect)))
    return profile
