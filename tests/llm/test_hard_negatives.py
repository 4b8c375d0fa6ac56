"""Hard negatives against a search through all rows."""

import numpy as np
import pytest

from aerolens.llm import hard_negatives
from aerolens.llm.hard_negatives import cells_by_bound, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def searched(rows, step=100, k=5):
    """``rows`` are usable and have different ids."""
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 2))
    codes = np.stack([np.floor(256 * np.array(r[1], np.float32).astype(float)).astype(int) for r in rows])
    out = []
    for a in np.flatnonzero(ids % step == 0):
        scores = codes @ codes[a]
        order = np.lexsort((ids, -scores))
        order = order[order != a]
        for p in order[labels[order] == labels[a]][:k]:
            close = [n for n in order[labels[order] != labels[a]] if 80 * scores[p] <= 100 * scores[n] <= 100 * scores[p]]
            out += [(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(close[:k], 1)]
    return sorted(tuple(map(int, row)) for row in out)


def made_up_rows(n, spread=0.3):
    dice = np.random.default_rng(n)
    centres = dice.normal(size=(6, 9))
    near = centres[dice.integers(0, 6, n)] + spread * dice.normal(size=(n, 9))
    near[n // 2 : n // 2 + n // 10] = near[n // 2]  # equal vectors, so equal scores
    return [(i * 5, v.tolist(), int(dice.integers(0, 3)), "clash") for i, v in enumerate(near)]


@pytest.mark.parametrize("first_rows,part_rows", [(4096, 16_384), (20, 50)])
def test_equals_a_full_search(spark, monkeypatch, first_rows, part_rows):
    monkeypatch.setattr(hard_negatives, "FIRST_ROWS", first_rows)
    monkeypatch.setattr(hard_negatives, "PART_ROWS", part_rows)
    rows = made_up_rows(600)
    got = mine_hard_negatives(spark, spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == searched(rows)


def test_unusable_and_repeated_rows_change_nothing(spark):
    rows = made_up_rows(200)
    odd = [
        (None, [1.0] * 9, 1, None), (7000, None, 1, None), (7100, [], 1, None), (7200, [1.0] * 9, None, None),
        (7300, [1.0, None] + [1.0] * 7, 1, None), (7400, [float("nan")] * 9, 1, None), (7500, [float("inf")] * 9, 1, None),
    ]
    got = mine_hard_negatives(spark, spark.createDataFrame(rows + rows[:50] + odd, SCHEMA))
    assert sorted(map(tuple, got.collect())) == searched(rows)


def test_no_rows_and_no_partners(spark):
    vectors = spark.createDataFrame(made_up_rows(20)[:1], SCHEMA)
    assert mine_hard_negatives(spark, vectors).count() == 0
    assert mine_hard_negatives(spark, vectors.limit(0)).count() == 0


def test_cells_come_in_falling_order_and_once():
    dice = np.random.default_rng(1)
    first, second = dice.normal(size=12), dice.normal(size=9)
    cells = list(cells_by_bound(first, second))
    bounds = [b for b, _, _ in cells]
    assert bounds == sorted(bounds, reverse=True)
    assert {(i, j) for _, i, j in cells} == {(i, j) for i in range(12) for j in range(9)} and len(cells) == 108
    assert all(np.isclose(b, first[i] + second[j]) for b, i, j in cells)
