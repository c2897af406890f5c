from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from immolake.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, vector array<bigint>, id string"


def _mined(spark, rows, **settings):
    df = spark.createDataFrame([(*row, "clashes") for row in rows], SCHEMA)
    return sorted(tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % 10 == 0, **settings).collect())


def _brute_force(rows, share=Fraction(4, 5), take=5):
    out = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:take]:
            fit = [(m, i) for m, i, l in scored if l != label and -share * minus <= -m <= -minus][:take]
            out += [(anchor, positive, rank, i, -minus, -m) for rank, (m, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread, size", [(3, 5), (60, 5), (60, 1), (5000, 5), (2 ** 29, 4)])
def test_against_all_pairs(spark, monkeypatch, spread, size):
    monkeypatch.setattr(hard_negatives, "PART_ENTRIES", 400)
    monkeypatch.setattr(hard_negatives, "LUMP", 16)
    rng = np.random.default_rng(size)
    centres = rng.integers(-spread, spread + 1, (6, size))
    rows = [(i, int(rng.integers(3)), (centres[rng.integers(6)] + rng.integers(-2, 3, size)).tolist()) for i in range(300)]
    assert _mined(spark, rows) == _brute_force(rows)


def test_a_search_stops_before_it_has_seen_all():
    rng = np.random.default_rng(0)
    centres = rng.integers(-100, 100, (8, 6))
    x = (centres[np.arange(4000) % 8] + rng.integers(-1, 2, (4000, 6))).astype(float)

    class Counted(np.ndarray):
        seen = 0

        def __getitem__(self, rows):
            found = np.asarray(self)[rows]
            Counted.seen += len(found)
            return found

    books = [hard_negatives.codebook(x[:, :3]), hard_negatives.codebook(x[:, 3:])]
    index = hard_negatives.MultiIndex(x, np.arange(4000), np.zeros(4000, int), books)
    index.vectors = index.vectors.view(Counted)
    best = index.search(x[0], 0, 0, True, [(-2 ** 62, 2 ** 62)], 5)[0]
    scores = x @ x[0]
    assert best == sorted((-int(scores[i]), i) for i in range(1, 4000))[:5]
    assert Counted.seen < 3000


def test_odd_rows(spark):
    rows = [(0, 1, [5, 5]), (1, 1, [4, 4]), (2, 2, [4, 4]), (3, 2, [4, 4]), (4, 2, [9, 9])]
    plain = _mined(spark, rows)
    assert plain == [(0, 1, 1, 2, 40, 40), (0, 1, 2, 3, 40, 40)]
    odd = [(5, None, [4, 4]), (6, 2, None), (7, 2, [4, None]), (8, 2, [4]), (9, 2, []), (11, 2, [2 ** 40, 0]), (2, 3, [4, 4]), (0, 1, [5, 5])]
    assert _mined(spark, rows + odd) == plain
    assert _mined(spark, []) == []
    assert _mined(spark, [(0, 1, [-5, 0]), (1, 1, [4, 0]), (2, 2, [4, 0])]) == []
