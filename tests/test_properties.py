"""Properties of the refresh: batching in order does not matter when change
times strictly increase, and row order or partitioning never matters."""

from __future__ import annotations

import random

from tidemark.plans.refresh import KeyMetadata, RefreshPlan
from tidemark.spec import ChangeSpec

from tests.builders import golden_target, log_rows, t

META = KeyMetadata((1,), 3)
SPEC = ChangeSpec(keys=("id",))


def _increasing_log(seed: int):
    """Changes with strictly increasing times (time = sequence), key changes
    as before image and update sharing time and sequence."""
    rng = random.Random(seed)
    rows, seq = [], 100
    for _ in range(40):
        seq += 1
        key = rng.choice([1, 2, 3, 4, 5, 6, 8, 9])
        kind = rng.random()
        if kind < 0.2:
            new = rng.choice([11, 12, 13, 14, 15])
            rows.append((key, f"b{seq}", "B", "", seq, seq, 60))
            rows.append((new, f"u{seq}", "U", "01", seq, seq, 60))
        elif kind < 0.35:
            rows.append((key, f"d{seq}", "D", "", seq, seq, 60))
        elif kind < 0.5:
            rows.append((key, f"i{seq}", "I", "07", seq, seq, 60))
        else:
            rows.append((key, f"u{seq}", "U", "02", seq, seq, 60))
    return rows


def _image(df):
    cols = [c for c in df.columns if c != "data_entrada_silver_utc"]
    return sorted(map(repr, (tuple(r) for r in df.select(*cols).collect())))


def test_in_order_batches_equal_one_batch(spark):
    for seed in (3, 4):
        rows = _increasing_log(seed)
        whole = RefreshPlan(golden_target(spark), log_rows(spark, rows), SPEC, t(70), META).result
        state = golden_target(spark)
        cuts = sorted(random.Random(seed).sample(range(1, len(rows)), 4))
        # Cut only between changes, never inside a before-image/update pair.
        cuts = [c for c in cuts if rows[c][2] != "U" or rows[c - 1][2] != "B"]
        bounds = [0, *cuts, len(rows)]
        for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
            plan = RefreshPlan(state, log_rows(spark, rows[lo:hi]), SPEC, t(70 + i), META, watermark=None)
            state = plan.result.checkpoint()
        assert _image(state) == _image(whole), f"seed {seed}"


def test_row_order_and_partitioning_do_not_matter(spark):
    rows = _increasing_log(5)
    a = RefreshPlan(golden_target(spark), log_rows(spark, rows), SPEC, t(70), META).result
    shuffled = list(rows)
    random.Random(1).shuffle(shuffled)
    b = RefreshPlan(golden_target(spark).repartition(5), log_rows(spark, shuffled).repartition(7),
                    SPEC, t(70), META).result
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
