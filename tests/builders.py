"""Small hand-built change logs and targets for tests.

A time ``N`` means 2024-01-01 00:00:00 plus ``N`` minutes, as timestamp_ntz.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

T0 = dt.datetime(2024, 1, 1)

LOG_SCHEMA = (
    "header__change_seq string, header__change_oper string, header__change_mask string, "
    "header__timestamp timestamp_ntz, id bigint, name string, qty int, "
    "data_carga_utc timestamp_ntz, data_entrada_raw_utc timestamp_ntz"
)
TARGET_SCHEMA = LOG_SCHEMA + ", data_entrada_silver_utc timestamp_ntz"


def t(n: int | None) -> dt.datetime | None:
    return None if n is None else T0 + dt.timedelta(minutes=n)


def log_rows(spark: SparkSession, rows) -> DataFrame:
    """rows: (id, name, op, mask, time, seq, arrival[, load]) with load 30 by default."""
    out = []
    for r in rows:
        ident, name, op, mask, time, seq, arrival = r[:7]
        load = r[7] if len(r) > 7 else 30
        out.append((None if seq is None else str(seq), op, mask, t(time), ident, name, 1,
                    t(load), t(arrival)))
    return spark.createDataFrame(out, LOG_SCHEMA)


def target_rows(spark: SparkSession, rows) -> DataFrame:
    """rows: (id, name, op, mask, time, seq, arrival, load, silver)."""
    out = []
    for ident, name, op, mask, time, seq, arrival, load, silver in rows:
        out.append((None if seq is None else str(seq), op, mask, t(time), ident, name, 1,
                    t(load), t(arrival), t(silver)))
    return spark.createDataFrame(out, TARGET_SCHEMA)


def golden_target(spark: SparkSession) -> DataFrame:
    ids = [1, 2, 3, 4, 5, 6, 8, 9, 10, 13, 14, None]
    return target_rows(spark, [
        (i, "old", "I", "07", None if i == 9 else 10, 1, 40, 10, 50) for i in ids
    ])


# The golden scenarios: (id, name, op, mask, change time, seq, log arrival).
GOLDEN_LOG = [
    (2, "a", "U", "02", 20, 101, 60),      # a sequence breaks a time tie
    (2, "b", "U", "02", 20, 102, 60),
    (3, "old", "D", "", 20, 103, 60),      # delete
    (4, "c", "U", "02", 19, 104, 60),      # update, then key change
    (4, "c", "B", "", 20, 105, 60),
    (40, "c", "U", "01", 20, 105, 60),
    (5, "d", "U", "02", 5, 106, 60),       # stale update
    (6, "e", "U", "02", 10, 107, 60),      # same time as the target
    (7, "f", "I", "07", 20, 108, 60),      # chain of key changes
    (7, "f", "B", "", 21, 109, 60),
    (70, "f", "U", "01", 21, 109, 60),
    (70, "f", "B", "", 22, 110, 60),
    (700, "f", "U", "01", 22, 110, 60),
    (8, "old", "B", "", 20, 111, 60),      # old key reused
    (80, "old", "U", "01", 20, 111, 60),
    (8, "g", "I", "07", 21, 112, 60),
    (9, "h", "U", "02", 20, 113, 60),      # load-time fallback
    (10, "i", "U", "02", 20, 114, 49),     # below the watermark
    (11, "j", "I", "07", 20, 115, 50),     # on the watermark
    (12, "k", "D", "", 20, 116, 60),       # delete of an unknown key
    (13, "old", "B", "", 20, 117, 60),     # non-key before image
    (13, "l", "U", "02", 20, 117, 60),
    (14, "old", "B", "", 10, 118, 60),     # key change at the target's time
    (140, "old", "U", "01", 10, 118, 60),
    (None, "m", "I", "07", 20, 119, 60),   # NULL key
]

# Expected (id, name, op, target arrival) after the run at time 70.
GOLDEN_EXPECTED = [
    (1, "old", "I", 50), (2, "b", "U", 70), (3, "old", "D", 70), (5, "old", "I", 50),
    (6, "old", "I", 50), (8, "g", "I", 70), (9, "h", "U", 70), (10, "old", "I", 50),
    (11, "j", "I", 70), (12, "k", "D", 70), (13, "l", "U", 70), (14, "old", "I", 50),
    (40, "c", "U", 70), (80, "old", "U", 70), (140, "old", "U", 70), (700, "f", "U", 70),
    (None, "old", "I", 50), (None, "m", "I", 70),
]
