"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from panelcast.llm import hard_negatives
from panelcast.llm.hard_negatives import Mining, mine_hard_negatives

SCHEMA = "vec_id bigint, label int, vector array<float>, score string"


def plain(rows, every, mining):
    """All pairs, sorted."""
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[1] for r in rows])
    vectors = np.floor(mining.scale * np.array([r[2] for r in rows], "f4").astype(float))
    found = set()
    for i in np.flatnonzero(ids % every == 0):
        scores = (vectors @ vectors[i]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][: mining.positives]:
            band = [j for j in order if labels[j] != labels[i] and mining.low * scores[p] <= 100 * scores[j] <= mining.high * scores[p]]
            found |= {(ids[i], ids[p], n + 1, ids[j], scores[p], scores[j]) for n, j in enumerate(band[: mining.negatives])}
    return found


def test_equals_all_pairs_over_several_blocks_and_dimensions(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 1600)
    rng = np.random.default_rng(3)
    for width, n in ((18, 300), (64, 150), (3, 120)):
        centres = rng.normal(size=(6, width))
        rows = [(i, int(rng.integers(4)), (centres[rng.integers(6)] + rng.normal(size=width) / 3).astype("f4").tolist(), "x") for i in range(n)]
        rows[7] = (7, rows[3][1], rows[3][2], None)  # the same vector twice: ties go to the smaller id
        mining = Mining(positives=4, negatives=3)
        got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, mining).collect()
        assert set(map(tuple, got)) == plain(rows, 10, mining) and got


def test_odd_rows_take_no_part(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.8, 0.0]), (3, 2, [0.7])]
    odd = [(None, 1, [1.0, 0.0]), (4, None, [0.9, 0.0]), (5, 2, None), (6, 2, [float("nan"), 0.0]), (7, 2, [float("inf"), 1.0]), (8, 2, [None, 1.0]), (1, 1, [1.0, 0.0]), (9, 3, [])]
    schema = "vec_id bigint, label int, vector array<float>"
    got = mine_hard_negatives(spark.createDataFrame(rows + odd, schema), F.col("vec_id") == 0).collect()
    assert [(r.positive_id, r["rank"], r.negative_id) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 1, 2), (1, 2, 3)]
    assert mine_hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") == 0).collect() == []
