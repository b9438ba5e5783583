"""The batched daily replay equals refreshing run after run."""

from __future__ import annotations

import random

from tidemark.operators import keychange
from tidemark.plans import replay
from tidemark.plans.refresh import KeyMetadata
from tidemark.spec import ChangeSpec

from tests.builders import log_rows, t

META = KeyMetadata((1,), 3)
SPEC = ChangeSpec(keys=("id",))
RUNS = [t(100 * i) for i in range(1, 13)]


def _generated_log(spark, seed: int):
    """Random changes over twelve runs: inserts, updates (some stale), deletes,
    key changes (a before image and an update sharing a sequence), NULL keys,
    repeated rows, rows landing exactly on a run time, quiet runs, and runs
    whose only changes are stale."""
    rng = random.Random(seed)
    rows, seq = [], 1000
    for run in range(12):
        if run in (4, 9):
            continue  # quiet run: nothing lands
        lo = 100 * run
        for _ in range(rng.randint(2, 7)):
            seq += 1
            key = rng.choice([1, 2, 3, 4, 5, 6, None])
            arrival = lo + rng.choice([0, 10, 50, 99])
            time = arrival - rng.choice([1, 5, 30, 400])
            op = rng.choice(["I", "U", "U", "D"])
            rows.append((key, f"v{seq}", op, "07" if op == "I" else ("02" if op == "U" else ""),
                         time, seq, arrival))
            if rng.random() < 0.2:
                rows.append(rows[-1])
            if rng.random() < 0.25 and key is not None:
                seq += 1
                new = key + 10 * rng.randint(1, 3)
                rows.append((key, f"v{seq}", "B", "", time + 1, seq, arrival))
                rows.append((new, f"v{seq}", "U", "01", time + 1, seq, arrival))
    # A run whose only change is stale: the watermark stays and the next run reads it again.
    rows.append((1, "stale", "U", "02", -5000, 5, 705))
    return log_rows(spark, rows)


def _rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_batched_replay_equals_sequential(spark):
    for seed in (1, 2, 3):
        log = _generated_log(spark, seed)
        fast = replay.replay_runs(log, SPEC, META, RUNS)
        slow = replay.replay_runs_sequential(log, SPEC, META, RUNS)
        assert _rows(fast) == _rows(slow), f"seed {seed}"


def test_more_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    setting = "spark.sql.shuffle.partitions"
    usual, used = spark.conf.get(setting), []
    log = _generated_log(spark, 1)
    expected = _rows(replay.replay_runs(log, SPEC, META, RUNS[:4]))

    def purge(tagged, *rest):
        used.append((tagged.count(), int(spark.conf.get(setting))))
        return keychange.purge_superseded_changes(tagged, *rest)

    monkeypatch.setattr(replay, "purge_superseded_changes", purge)
    monkeypatch.setattr(replay, "TASK_ROWS", 1)
    assert _rows(replay.replay_runs(log, SPEC, META, RUNS[:4])) == expected
    assert used and all(partitions >= rows > 8 for rows, partitions in used)
    assert spark.conf.get(setting) == usual


def test_daily_run_times():
    import datetime as dt
    times = replay.daily_run_times(dt.datetime(2026, 1, 2, 2), dt.date(2026, 1, 4))
    assert times == [dt.datetime(2026, 1, 2, 2), dt.datetime(2026, 1, 3, 2), dt.datetime(2026, 1, 4, 2)]
