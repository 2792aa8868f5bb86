"""Hard negatives against brute force, on rows made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fieldstats.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string"


def expected(rows, every):
    """(anchor, positive, rank, negative, positive score, negative score) by plain loops."""
    whole = [(r[0], r[2], [int((x * 256) // 1) for x in r[1]]) for r in rows]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor, label, vector in whole:
        if anchor % every:
            continue
        near = sorted((-score(vector, v), i, lab) for i, lab, v in whole if i != anchor)
        for minus, positive, _ in [n for n in near if n[2] == label][:5]:
            fits = [n for n in near if n[2] != label and -80 * minus <= -100 * n[0] <= -100 * minus]
            out += [(anchor, positive, rank + 1, i, -minus, -m) for rank, (m, i, _) in enumerate(fits[:5])]
    return sorted(out)


def made_up_rows(count, width=6, seed=3):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = []
    for i in range(count):
        near = rng.choice(centres)
        rows.append((i, [float(np.float32(c + rng.gauss(0, 0.3))) for c in near], rng.randrange(4), "own", "own"))
    rows += [(count + i, list(rows[7][1]), 1 + i % 2, None, None) for i in range(12)]  # ties
    return [*rows, (count + 20, [0.0] * width, 1, None, None), (count + 21, [-x for x in rows[0][1]], 2, None, None)]


def mined(rows, every=10):
    vectors = hard_negatives.whole_vectors(rows)
    return sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(vectors, F.col("id") % every == 0).collect())


def test_matches_brute_force_with_ties_and_unusable_rows(spark):
    rows = made_up_rows(700)
    unusable = [(10_000, None, 1, "", ""), (10_010, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "", ""), (10_020, rows[0][1], None, "", ""),
                (10_030, [float("nan")] * 6, 2, "", ""), (10_040, [float("inf")] * 6, 2, "", ""), (None, rows[0][1], 1, "", "")]
    want = expected(rows, 10)
    assert want and mined(spark.createDataFrame(rows + unusable, SCHEMA).repartition(7)) == want


def test_bounds_of_a_window_hold_its_scores():
    near = np.array([[256, 0], [250, 20]])
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([0]), pa.array([[256, 0]])], ["id", "label", "vector"])
    references = np.array([[1.0, 0.0]])
    anchors = hard_negatives._Anchors(batch, references, 2)
    window = lambda v: {"angles_from": hard_negatives._angles(v, references).min(0), "angles_to": hard_negatives._angles(v, references).max(0),
                        "norm_from": np.linalg.norm(v, axis=1).min(), "norm_to": np.linalg.norm(v, axis=1).max()}
    for vectors in (near, -near, near[:, ::-1]):
        low, high = anchors._bounds(window(vectors))
        scores = vectors @ np.array([256, 0])
        assert low[0] <= scores.min() and scores.max() <= high[0] and high[0] - low[0] < 0.2 * 256 * 256


def test_large_components_and_vectors_of_two_lengths(spark):
    rows = [(i * 5, [float(2**20 * (i + 1)), float(i)][: 1 + i % 2], i % 2, "", "") for i in range(8)]
    padded = [(r[0], [*r[1], 0.0][:2], *r[2:]) for r in rows]
    assert mined(spark.createDataFrame(rows, SCHEMA)) == expected(padded, 10)


def test_empty_table_and_lone_anchor(spark):
    assert mined(spark.createDataFrame([], SCHEMA)) == []
    assert mined(spark.createDataFrame([(0, [1.0, 2.0], 1, "", "")], SCHEMA)) == []


def test_repeated_rows_count_each_time(spark):
    rows = [(0, [1.0, 0.0], 0, "", ""), (1, [0.9, 0.0], 0, "", ""), (2, [0.85, 0.0], 1, "", "")]
    got = mined(spark.createDataFrame(rows + rows[2:], SCHEMA))
    by_positive = defaultdict(list)
    for anchor, positive, rank, negative, *_ in got:
        by_positive[anchor, positive].append((rank, negative))
    assert by_positive == {(0, 1): [(1, 2), (2, 2)]}
