"""Hard negatives, compared with the scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from timecost.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, cluster string"


def compare_all_pairs(rows, is_anchor, positives=5, negatives=3):
    taking_part = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, *_ in rows
                   if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, v) in taking_part.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in taking_part.items() if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [(i, -s) for s, i, other in scored if other != label and 50 * -score <= -100 * s <= 95 * -score]
            out += [(a, positive, k, i, -score, s) for k, (i, s) in enumerate(hard[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("step", [16, 512])
def test_equal_to_all_pairs(spark, monkeypatch, step):
    monkeypatch.setattr(hard_negatives, "STEP", step)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12))
    vectors = centres[rng.integers(0, 6, 400)] * rng.uniform(0.2, 1, (400, 1)) + rng.normal(size=(400, 12)) / 3
    rows = [(i, v.tolist(), int(rng.integers(0, 3)), "?", None) for i, v in enumerate(vectors)]
    rows += [(400 + i, rows[0][1], i % 2, "?", None) for i in range(60)]  # many ties
    # Odd rows: nothing given, not a number, endless, all zero, a shorter vector, the only one of its label.
    rows += [(500, None, 1, "?", None), (505, rows[1][1], None, "?", None), (510, [None] * 12, 1, "?", None), (515, [math.nan] * 12, 1, "?", None),
             (520, [math.inf] * 12, 1, "?", None), (525, [0.0] * 12, 1, "?", None), (530, [1.0] * 5, 1, "?", None), (535, rows[2][1], 9, "?", None)]
    whole = hard_negatives.whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = hard_negatives.mine_negatives(whole, F.col("id") % 5 == 0).collect()
    assert sorted(map(tuple, found)) == compare_all_pairs(rows, lambda i: i % 5 == 0)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(i // 2, [1.0, i // 2 / 9], i // 2 % 2, "?", None) for i in range(20)]
    whole = hard_negatives.whole_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, hard_negatives.mine_negatives(whole, F.lit(True)).collect())) == compare_all_pairs(rows[::2], lambda i: True)
    assert hard_negatives.mine_negatives(whole, F.lit(False)).count() == 0
    assert hard_negatives.mine_negatives(whole.where("false"), F.lit(True)).count() == 0


def test_walk_ends_early():
    rng = np.random.default_rng(1)
    near, far = rng.normal(size=(600, 8)) / 50 + np.eye(8)[0], rng.normal(size=(5000, 8)) / 50 - np.eye(8)[0]
    vectors = np.floor(256 * np.concatenate([near, far]))
    block = hard_negatives.Block(np.arange(5600), np.zeros(5600, int), vectors)
    block.sort_for(0, np.eye(8)[0], 0.2)
    block.vectors[600:] = 1e5 * np.eye(8)[0]  # would win, if looked at
    wide = np.full((1, 1), 1 << 60)
    best = block.walk(np.array([0]), np.array([0]), vectors[:1], -wide, wide, True, 5)
    scores = np.sort(vectors[1:600] @ vectors[0])[-5:]
    assert (best[0, 0] >> 20).tolist() == scores.tolist()
