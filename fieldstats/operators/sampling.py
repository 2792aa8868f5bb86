"""Reproducible samples and splits keyed on the record id.

A row's fate depends only on its key and a salt (``unit_hash``), so every copy
of a record falls the same way, results do not change when the input is
repartitioned or reordered, and no step needs a shuffle: each is a filter or
a projection next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.functions.keyhash import unit_hash


def split_salt(seed: int) -> str:
    return f"split:{seed}:"


def sample_salt(seed: int) -> str:
    return f"sample:{seed}:"


def sample_fraction(
    df: DataFrame, fraction: float = 0.1, seed: int = 42, key: str = S.RECORD_ID
) -> DataFrame:
    """Keep each key (all its rows) with probability ``fraction``."""
    return df.filter(unit_hash(key, sample_salt(seed)) < F.lit(fraction))


def train_side(weights: tuple[float, float], seed: int, key: str = S.RECORD_ID) -> Column:
    """True for rows on the training side of a ``weights`` split."""
    share = weights[0] / (weights[0] + weights[1])
    return unit_hash(key, split_salt(seed)) < F.lit(share)


def train_test_split(
    df: DataFrame,
    weights: tuple[float, float] = (0.8, 0.2),
    seed: int = 42,
    key: str = S.RECORD_ID,
) -> DataFrame:
    """Every row once, with ``split`` set to train or test by its key."""
    side = F.when(train_side(weights, seed, key), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn("split", side)


def sample_capped(
    df: DataFrame, max_points: int = 2000, seed: int = 42, key: str = S.RECORD_ID
) -> DataFrame:
    """At most ``max_points`` rows: exactly that many when the table is larger.

    Rows are ranked by a salted hash of the key, ties broken by the remaining
    columns, and the first ``max_points`` kept. The cap is the feature (chart
    points), not a way around data volume.

    A top-k merges one heap per partition in a single place, so first keep
    only rows whose hash is below a threshold expected to pass about ten
    times ``max_points`` rows. When fewer than ``max_points`` pass, the
    filter switches itself off, so the result is always the exact top-k.
    Both guards are scalar subqueries (counts over the key column only).
    """
    rank = unit_hash(key, f"capped:{seed}:")
    total = df.agg(F.count("*")).scalar()
    threshold = F.least(F.lit(1.0), F.lit(10.0 * max_points) / F.greatest(total, F.lit(1)))
    passing = df.filter(rank <= threshold).agg(F.count("*")).scalar()
    candidates = df.filter((rank <= threshold) | (passing < F.lit(max_points)))
    others = [F.asc_nulls_first(c) for c in df.columns]
    return candidates.orderBy(rank, *others).limit(max_points)
