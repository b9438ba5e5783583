"""The as-of join against a plain loop, and how it deals a hot key."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random

from pyspark.sql import functions as F

from tidemark.operators.asof import as_of_join

from tests.builders import t


def _tables(spark, n: int = 400):
    """Made-up events and images: one key holds most of both; some keys, times and orders are NULL."""
    rng = random.Random(6)

    def key():
        return rng.choice([1] * 12 + [2, 3, 4, None])

    events = [(i, key(), t(rng.choice([None, *range(0, 1000, 7)])), "clash") for i in range(n)]
    images = [(key(), t(rng.choice([None, *range(200, 900, 7)])), rng.choice([None, 1, 2, 3, 4]), f"v{i}") for i in range(n)]
    return (events, images, spark.createDataFrame(events, "n int, holder int, at timestamp_ntz, image string"),
            spark.createDataFrame(images, "party int, seen timestamp_ntz, seq int, name string"))


def test_matches_a_plain_loop(spark):
    events, images, left, right = _tables(spark)
    found = as_of_join(left.withColumnRenamed("image", "note"), right, {"holder": "party"}, F.col("at"), F.col("seen"), [F.col("seq")]).collect()
    assert len(found) == len(events)
    by_event = {r["n"]: r["image"] for r in found}
    for n, holder, at, _ in events:
        known = [i for i in images if holder is not None and i[0] == holder and at is not None and i[1] is not None and i[1] <= at]
        if not known:
            assert by_event[n] is None
            continue
        last = max((i[1], -1 if i[2] is None else i[2]) for i in known)
        # Of images that tie on time and order any one may be taken.
        assert by_event[n]["name"] in {i[3] for i in known if (i[1], -1 if i[2] is None else i[2]) == last}


def test_several_keys_repeated_events_and_empty_tables(spark):
    event = (1, "a", t(5))
    left = spark.createDataFrame([event, event, (1, "b", t(5)), (None, "a", t(5))], "x int, y string, at timestamp_ntz")
    right = spark.createDataFrame([("a", 1, t(5), "now"), ("a", 1, t(6), "later"), ("b", 2, t(1), "other")], "q string, p int, seen timestamp_ntz, name string")
    join = dict(on={"x": "p", "y": "q"}, event_time=F.col("at"), image_time=F.col("seen"))
    assert sorted((str(r["x"]), r["y"], r["image"] and r["image"]["name"]) for r in as_of_join(left, right, **join).collect()) == [
        ("1", "a", "now"), ("1", "a", "now"), ("1", "b", None), ("None", "a", None)]
    assert as_of_join(left.limit(0), right, **join).count() == 0
    assert as_of_join(left, right.limit(0), **join).where("image IS NULL").count() == 4


def test_a_hot_key_is_dealt_by_time(spark):
    hours = [(1, t(0) + dt.timedelta(hours=h)) for h in range(500)]
    left = spark.createDataFrame(hours, "holder int, at timestamp_ntz")
    found = as_of_join(left, left.toDF("party", "seen"), {"holder": "party"}, F.col("at"), F.col("seen"))
    assert found.where("image.seen = at").count() == 500
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        found.explain("formatted")
    assert "Join type: Inner" not in text.getvalue() and "NestedLoop" not in text.getvalue()
    # Events are shuffled by key and time bucket, never by the key alone.
    shuffles = [line for line in text.getvalue().splitlines() if "hashpartitioning(" in line]
    assert any("__bucket" in line for line in shuffles)
    for part in text.getvalue().split("\n\n"):
        if "Exchange" in part and "hashpartitioning(" in part and "__bucket" not in part.split("hashpartitioning(")[1]:
            assert "__event" not in part
