"""Rebuilding a current-state table as its scheduled daily runs would have built it.

The first run creates the table from the rows landed before it; each later
run refreshes the previous run's output with the rows landed before its own
start, reading from the previous output's watermark (rows on it are read
again). Every run follows exactly the refresh rules.

Running hundreds of refreshes one after the other would make hundreds of
small Spark jobs. Instead the whole replay is one plan:

1. Every log row is tagged with the run(s) that read it, from the watermark
   sequence (first guess: every run advances the watermark to its own time).
2. Key changes, before images, the purge, the newest change and the earliest
   before image are computed for all runs at once, with the run as part of
   the key, so each is the same partitioned operator the refresh uses.
3. Each key's runs are folded in order with Spark's ``aggregate`` function:
   delete when the earliest before image is newer, insert when absent, replace
   when strictly newer. A key has at most one entry per run, so the fold's
   input is bounded by the number of runs, never by how hot the key is.
4. The fold also yields every version's lifetime, from which the watermark
   each run would have seen is recomputed (a few hundred numbers on the
   driver). If it differs from the guess the replay is repeated with the new
   sequence; a consistent sequence proves the result equals the sequential
   runs. If none is found, the runs are replayed one by one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.changes import effective_time, seq_number
from tidemark.operators.dedup import earliest_before_image_per_key, latest_change_per_key
from tidemark.operators.increment import read_watermark, ts_literal
from tidemark.operators.keychange import (
    detect_key_changes,
    fixed_key_bits,
    pair_before_images,
    purge_superseded_changes,
)
from tidemark.operators.schema import normalize_column_names
from tidemark.plans.refresh import KeyMetadata, RefreshPlan
from tidemark.spec import ChangeSpec, KeyLayout

RUN = "__run"
#: Log rows for each shuffle partition, so that a task's memory doesn't grow with the log.
TASK_ROWS = 100_000


def daily_run_times(first: dt.datetime, last_day: dt.date) -> list[dt.datetime]:
    """Run times from ``first`` to ``last_day`` at the same time of day, one per day."""
    out, t = [], first
    while t.date() <= last_day:
        out.append(t)
        t = t + dt.timedelta(days=1)
    return out


def replay_runs_sequential(log: DataFrame, spec: ChangeSpec, key_meta: KeyMetadata,
                           run_times: list[dt.datetime]) -> DataFrame:
    """The replay as one refresh per run, each run's state checkpointed to the
    shared checkpoint folder (which cuts the plan and survives executor loss)."""
    fixed_bits = None
    if spec.layout == KeyLayout.FIXED:
        fixed_bits = fixed_key_bits(key_meta.key_ordinals, spec.bit_offset)
    first = run_times[0]
    boot = RefreshPlan(None, log, spec, first, key_meta, watermark=None, read_before=first,
                       key_bits=fixed_bits)
    state = boot.result.checkpoint()
    for run_ts in run_times[1:]:
        w = read_watermark(state, spec)
        plan = RefreshPlan(state, log, spec, run_ts, key_meta, watermark=w, read_before=run_ts,
                           key_bits=fixed_bits)
        if plan.dropped and plan.is_empty():
            continue
        state = plan.result.checkpoint()
    return state


def _ts_array(values: list[dt.datetime | None]) -> Column:
    return F.array(*[ts_literal(v) for v in values])


def _tag_runs(log: DataFrame, spec: ChangeSpec, watermarks: list[dt.datetime | None],
              run_times: list[dt.datetime]) -> DataFrame:
    """Each row once per run that reads it: ``watermark <= arrival < run time``.

    Runs with a watermark are matched by an equi-join on the arrival day with
    a table listing, per run, the days its read window touches, then the exact
    bounds are checked. That table comes from the run schedule alone (runs
    times days per window), so broadcasting it is safe at any data size. A
    run without a watermark (the first load, or a run after the table became
    empty) reads everything before it.
    """
    spark = log.sparkSession
    arrival = F.col(f"`{spec.arrival}`")
    windows = []
    for i, (lo, hi) in enumerate(zip(watermarks, run_times)):
        if lo is None:
            continue
        day = lo.date()
        while day <= hi.date():
            windows.append((i, day, lo, hi))
            day += dt.timedelta(days=1)
    parts = []
    if windows:
        sched = spark.createDataFrame(
            windows, f"{RUN} int, __day date, __lo timestamp_ntz, __hi timestamp_ntz")
        bounded = log.join(F.broadcast(sched), F.to_date(arrival) == F.col("__day")) \
            .where((arrival >= F.col("__lo")) & (arrival < F.col("__hi"))) \
            .drop("__day", "__lo", "__hi")
        parts.append(bounded)
    for i, (lo, hi) in enumerate(zip(watermarks, run_times)):
        if lo is None:
            parts.append(log.where(arrival < ts_literal(hi)).withColumn(RUN, F.lit(i)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _fold_sql(spec: ChangeSpec, n_runs: int) -> str:
    """SQL folding a key's per-run entries into its final version and the
    lifetime of every version it had."""
    del_ = "(x.has_eb AND s.ex AND coalesce(s.eff < x.eb_eff, false))"
    s1 = {
        "ex": f"(s.ex AND NOT {del_})",
        "eff": "s.eff", "seq": "s.seq", "run": "s.run",
        "vers": f"CASE WHEN {del_} THEN concat(s.vers, array(named_struct('m', s.run, 'e', x.run))) "
                "ELSE s.vers END",
    }
    newer = f"coalesce({s1['eff']} < x.l_eff, false)"
    if spec.tie_break_on_seq:
        newer = (f"({newer} OR coalesce({s1['eff']} = x.l_eff AND coalesce(x.l_seq, 0) > "
                 f"coalesce({s1['seq']}, 0), false))")
    ins = f"(x.has_l AND NOT {s1['ex']})"
    upd = f"(x.has_l AND {s1['ex']} AND {newer})"
    take = f"({ins} OR {upd})"
    step = (
        "named_struct("
        f"'ex', ({s1['ex']} OR x.has_l), "
        f"'eff', CASE WHEN {take} THEN x.l_eff ELSE {s1['eff']} END, "
        f"'seq', CASE WHEN {take} THEN x.l_seq ELSE {s1['seq']} END, "
        f"'run', CASE WHEN {take} THEN x.run ELSE {s1['run']} END, "
        f"'vers', CASE WHEN {upd} THEN concat({s1['vers']}, array(named_struct('m', {s1['run']}, 'e', x.run))) "
        f"ELSE {s1['vers']} END)"
    )
    init = ("named_struct('ex', false, 'eff', CAST(NULL AS TIMESTAMP_NTZ), "
            "'seq', CAST(NULL AS DECIMAL(38,0)), 'run', -1, "
            "'vers', CAST(array() AS ARRAY<STRUCT<m: INT, e: INT>>))")
    finish = (f"named_struct('ex', s.ex, 'run', s.run, 'vers', CASE WHEN s.ex THEN "
              f"concat(s.vers, array(named_struct('m', s.run, 'e', {n_runs}))) ELSE s.vers END)")
    return f"aggregate(__entries, {init}, (s, x) -> {step}, s -> {finish})"


@contextmanager
def _shuffling_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Shuffles of what runs inside have at least so many partitions; adaptive execution joins small ones."""
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(max(int(usual), partitions)))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def _replay_once(tagged: DataFrame, spec: ChangeSpec, key_bits: list[int], run_times: list[dt.datetime]):
    n_runs = len(run_times)
    keys = list(spec.keys)
    run_spec = spec.with_options(keys=(RUN, *keys))
    kc = detect_key_changes(tagged, key_bits, run_spec)
    before = pair_before_images(tagged, kc, run_spec, scope=(RUN,))
    cleaned = purge_superseded_changes(tagged, before, run_spec) if key_bits else tagged
    latest = latest_change_per_key(cleaned, run_spec)
    earliest = earliest_before_image_per_key(before, run_spec)

    all_keys = None
    for k in keys:
        term = F.col(f"`{k}`").isNotNull()
        all_keys = term if all_keys is None else all_keys & term

    l_e = latest.where(all_keys).select(RUN, *keys, F.lit(True).alias("has_l"),
                                        effective_time(spec).alias("l_eff"), seq_number(spec).alias("l_seq"))
    b_e = earliest.where(all_keys).select(RUN, *keys, F.lit(True).alias("has_eb"),
                                          effective_time(spec).alias("eb_eff"))
    entries = l_e.join(b_e, [RUN, *keys], "full_outer").select(
        *keys, F.struct(
            F.col(RUN).cast("int").alias("run"),
            F.coalesce(F.col("has_l"), F.lit(False)).alias("has_l"), "l_eff", "l_seq",
            F.coalesce(F.col("has_eb"), F.lit(False)).alias("has_eb"), "eb_eff",
        ).alias("__entry"))
    folded = entries.groupBy(*keys).agg(F.sort_array(F.collect_list("__entry")).alias("__entries")) \
        .select(*keys, F.expr(_fold_sql(spec, n_runs)).alias("__f")).checkpoint()

    stamps = _ts_array(run_times)
    finals = folded.where(F.col("__f.ex")).select(*keys, F.col("__f.run").alias(RUN))
    kept = latest.join(finals, [RUN, *keys], "left_semi")
    null_keyed = latest.where(~all_keys)
    rows = kept.unionByName(null_keyed)
    state = rows.withColumn(spec.target_arrival, F.element_at(stamps, F.col(RUN) + 1)).drop(RUN)

    versions = folded.select(F.explode("__f.vers").alias("v")).select("v.m", "v.e") \
        .unionByName(null_keyed.select(F.col(RUN).cast("int").alias("m"), F.lit(n_runs).alias("e"))) \
        .distinct().collect()
    seen: list[dt.datetime | None] = [None]
    for i in range(n_runs - 1):
        alive = [m for m, e in ((r["m"], r["e"]) for r in versions) if m <= i < e]
        seen.append(run_times[max(alive)] if alive else None)
    return state, seen


def replay_runs(log: DataFrame, spec: ChangeSpec, key_meta: KeyMetadata,
                run_times: list[dt.datetime], max_rounds: int = 6) -> DataFrame:
    """The table after a first load at ``run_times[0]`` and a refresh at each later time."""
    if not run_times:
        raise ValueError("no runs to replay")
    log = normalize_column_names(log)
    if spec.layout != KeyLayout.FIXED:
        return replay_runs_sequential(log, spec, key_meta, run_times)
    bits = fixed_key_bits(key_meta.key_ordinals, spec.bit_offset)
    guess: list[dt.datetime | None] = [None, *run_times[:-1]]
    for _ in range(max_rounds):
        # Every stage reads the tagged log; keep it rather than rescanning.
        tagged = _tag_runs(log, spec, guess, run_times).persist(StorageLevel.MEMORY_AND_DISK)
        with _shuffling_into(log.sparkSession, -(-tagged.count() // TASK_ROWS)):
            state, seen = _replay_once(tagged, spec, bits, run_times)
            if seen == guess:
                # Materialize the state while the tagged log is still held, so
                # writing it later does not rescan and re-plan every run.
                done = state.select(*log.columns, spec.target_arrival).checkpoint()
                tagged.unpersist()
                return done
        tagged.unpersist()
        guess = seen
    return replay_runs_sequential(log, spec, key_meta, run_times)


def replay_until(log: DataFrame, spec: ChangeSpec, key_meta: KeyMetadata,
                 first_run: dt.datetime, last_day: dt.date) -> DataFrame:
    return replay_runs(log, spec, key_meta, daily_run_times(first_run, last_day))
