"""Effective time, sequence numbers and key-match conditions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.spec import ChangeSpec

SEQ_TYPE = "decimal(38,0)"


def _ref(name: str, alias: str | None) -> Column:
    return F.col(f"{alias}.`{name}`") if alias else F.col(f"`{name}`")


def effective_time(spec: ChangeSpec, alias: str | None = None) -> Column:
    """The change time, or the load time standing in for a missing one.

    Both are read as ``timestamp_ntz`` so results never depend on the
    session time zone; text that is not a time becomes NULL.
    """
    return F.coalesce(
        _ref(spec.change_ts, alias).try_cast("timestamp_ntz"),
        _ref(spec.load_ts, alias).try_cast("timestamp_ntz"),
    )


def seq_number(spec: ChangeSpec, alias: str | None = None) -> Column:
    """The change sequence read as a whole number (35 digits fit); NULL if not one."""
    return _ref(spec.seq, alias).try_cast(SEQ_TYPE)


def key_condition(spec: ChangeSpec, left: str, right: str, null_safe: bool | None = None) -> Column:
    """Equality of every key column between two aliased frames."""
    safe = spec.null_safe_keys if null_safe is None else null_safe
    cond = None
    for k in spec.keys:
        lc, rc = _ref(k, left), _ref(k, right)
        term = lc.eqNullSafe(rc) if safe else (lc == rc)
        cond = term if cond is None else (cond & term)
    return cond
