"""The audit trail of fields against a plain loop, and how it deals a hot key."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random

from tidemark.operators.field_changes import field_changes
from tidemark.spec import ChangeSpec

from tests.builders import LOG_SCHEMA, log_rows, t

SPEC = ChangeSpec(keys=("id",))


def _found(spark, rows):
    return sorted(map(str, (tuple(r) for r in field_changes(log_rows(spark, rows), SPEC).collect())))


def test_renumbered_updates_are_compared_with_their_before_image(spark):
    rows = [(1, "a", "I", "07", 1, 1, 60), (1, "b", "B", "", 2, 2, 60), (9, "c", "U", "01", 2, 2, 60), (9, "c", "U", "02", 3, 3, 60)]
    assert _found(spark, rows) == sorted(map(str, [
        (9, "2", t(2), "id", "1", "9"), (9, "2", t(2), "name", "b", "c")]))


def test_first_updates_deletes_and_copies(spark):
    rows = [
        (1, "first", "U", "02", 1, 1, 60),                                         # nothing to compare with
        (2, None, "D", "", 1, 2, 60), (2, "x", "U", "02", 200, 3, 60),             # a delete is a previous row; hours apart
        (3, "p", "I", "07", 1, 4, 60), (3, "q", "U", "02", None, 5, 61, 40), (3, "q", "U", "02", None, 5, 90, 80),  # loaded again
        (None, "m", "I", "07", 1, 6, 60), (None, "n", "U", "02", 2, 7, 60),        # no key, so no previous row
    ]
    assert _found(spark, rows) == sorted(map(str, [(2, "3", t(200), "name", None, "x"), (3, "5", t(40), "name", "p", "q")]))
    assert field_changes(log_rows(spark, rows).limit(0), SPEC).count() == 0


def test_matches_a_plain_loop(spark):
    rng = random.Random(4)
    # Made-up log: one key holds most rows, many share a time or a sequence.
    log = [(rng.choice([1] * 8 + [2, 3]), rng.choice([None, "a", "b", "C"]), rng.choice("IUUUUDB"), "", rng.choice([None, *range(0, 900, 9)]),
            rng.choice([None, *range(200)]), 60, rng.randrange(900)) for _ in range(500)]

    def low(v):
        return (v is not None, v)

    once = {}
    for ident, name, op, _, time, seq, _, load in log:
        row = (ident, name, op, time, seq)
        once[row] = min(load, once.get(row, load))
    rows = sorted(((load if time is None else time, seq, ident, name, op) for (ident, name, op, time, seq), load in once.items()),
                  key=lambda r: tuple(map(low, r)))
    want, last = [], {}
    for eff, seq, ident, name, op in rows:
        if op == "U":
            images = [r for r in rows if r[4] == "B" and seq is not None and r[1] == seq]
            old = images[0][2:4] if images else last.get(ident)
            for column, was, now in zip(("id", "name"), old or (ident, name), (ident, name)):
                if was != now:
                    want.append((ident, None if seq is None else str(seq), t(eff), column, None if was is None else str(was), None if now is None else str(now)))
        if op != "B":
            last[ident] = (ident, name)
    assert len(want) > 100 and _found(spark, log) == sorted(map(str, want))


def test_times_are_written_with_microseconds(spark):
    schema = "id int, header__change_seq string, header__change_oper string, header__timestamp timestamp_ntz, data_carga_utc timestamp_ntz, " \
             "data_entrada_raw_utc timestamp_ntz, seen timestamp_ntz, sum decimal(18,2)"
    moment = dt.datetime(2024, 3, 31, 2, 30, 0, 120000)
    log = spark.createDataFrame([(1, "1", "I", t(1), t(1), t(1), moment, None), (1, "2", "U", t(2), t(2), t(2), t(0), 0)], schema.replace("decimal(18,2)", "int"))
    found = field_changes(log.withColumn("sum", log["sum"].cast("decimal(18,2)")), SPEC).select("col_name", "old_value", "new_value")
    assert sorted(map(tuple, found.collect())) == [
        ("seen", "2024-03-31 02:30:00.120000", "2024-01-01 00:00:00.000000"), ("sum", None, "0.00")]


def test_a_hot_key_is_dealt_by_time(spark):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        field_changes(spark.createDataFrame([], LOG_SCHEMA), SPEC).explain("formatted")
    assert "NestedLoop" not in text.getvalue() and "Cartesian" not in text.getvalue()
    shuffles = [line for line in text.getvalue().splitlines() if "hashpartitioning(" in line]
    # Only the last rows of the buckets are ever shuffled by the key alone.
    assert sum("hashpartitioning(id" in line and "__bucket" not in line for line in shuffles) == 1
