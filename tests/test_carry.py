"""Changes kept between batches decide a refresh as all changes would."""

from __future__ import annotations

import random

import pytest

from tidemark.operators.carry import changes_to_carry
from tidemark.plans.refresh import KeyMetadata, RefreshPlan
from tidemark.spec import ChangeSpec

from tests.builders import GOLDEN_LOG, golden_target, log_rows, t

META = KeyMetadata((1,), 3)


def _made_up_log(rng: random.Random, n: int):
    """Changes of few keys with many ties, missing times and sequences, key changes, and halves without partner."""
    rows = []
    for i in range(n):
        key, time, seq = rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice([None, *range(11, 25)]), rng.choice([None, *range(1, 40)])
        load = rng.choice([12, 18, 30])
        kind = rng.random()
        if kind < 0.3:
            old, new = rng.choice([1, 2, 3, 4]), rng.choice([1, 2, 3, 4, 5, 6])
            both = [(old, f"v{i}", "B", "", time, 100 + i, 60, load), (new, f"v{i}", "U", "01", time, 100 + i, 60, load)]
            rows += both if kind < 0.25 else both[:1] if kind < 0.28 else both[1:]
        else:
            rows.append((key, f"v{i}", rng.choice("IUUD"), "02", time, seq, 60, load))
    return rows + rng.sample(rows, n // 10)


def _table(plan):
    return sorted(map(repr, plan.result.collect()))


@pytest.mark.parametrize("seed", range(4))
def test_any_split_into_batches_gives_the_same_table(spark, seed):
    rng, spec = random.Random(seed), ChangeSpec(keys=("id",), null_safe_keys=seed == 3)
    rows = _made_up_log(rng, 60)
    rng.shuffle(rows)
    kept = log_rows(spark, rows[:0])
    for at in range(0, len(rows), 25):
        kept = changes_to_carry(kept.union(log_rows(spark, rows[at:at + 25])), [0], spec)
        kept = spark.createDataFrame(kept.collect(), kept.schema)
    whole = RefreshPlan(golden_target(spark), log_rows(spark, rows), spec, t(70), META, watermark=None)
    assert _table(RefreshPlan(golden_target(spark), kept, spec, t(70), META, watermark=None)) == _table(whole)


def test_what_is_kept_grows_with_keys_not_with_changes(spark):
    spec = ChangeSpec(keys=("id",))
    rows = [(i % 3, f"v{i}", "U", "02", 10 + i, i, 60) for i in range(600)]
    assert changes_to_carry(log_rows(spark, rows), [0], spec).count() == 3
    moved = [r for i in range(200) for r in ((1, "v", "B", "", 10 + i, i, 60), (100 + i, "v", "U", "01", 10 + i, i, 60))]
    kept = changes_to_carry(log_rows(spark, moved), [0], spec)
    assert kept.where("id = 1").count() == 2  # the earliest and the last image of the old key
    assert changes_to_carry(log_rows(spark, GOLDEN_LOG).limit(0), [0], spec).count() == 0
