"""The purge's before-image staircase against a brute-force dominance check."""

from __future__ import annotations

import random

from tidemark.operators.keychange import _before_frontier
from tidemark.spec import ChangeSpec

from tests.builders import log_rows


def test_staircase_keeps_exactly_the_undominated_images(spark):
    rng = random.Random(7)
    rows = [(rng.choice([1, 2, 3]), "x", "B", "", rng.randint(0, 3000), rng.randint(1, 500), 10)
            for _ in range(400)]
    rows.append((None, "x", "B", "", 10, 999, 10))
    df = log_rows(spark, rows)
    got = sorted((r["id"], r["__b_eff"], int(r["__b_seq"]))
                 for r in _before_frontier(df, ChangeSpec(keys=("id",))).collect())
    best: dict = {}
    for r in df.where("id IS NOT NULL").collect():
        key = (r["id"], r["header__timestamp"])
        best[key] = max(best.get(key, 0), int(r["header__change_seq"]))
    want = sorted((k, e, s) for (k, e), s in best.items()
                  if not any(k2 == k and e2 > e and s2 >= s for (k2, e2), s2 in best.items()))
    assert got == want
