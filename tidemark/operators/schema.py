"""Schema drift between a change log and its current-state table.

New source columns are added to the target (NULL in untouched rows); columns
the source no longer sends stay in the target and are set to NULL in every
row ("soft drop"). Names are compared after normalization, so a column that
was only renamed by case, blanks or accents is neither added nor dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tidemark.functions.names import normalize_name, normalized_names
from tidemark.spec import ChangeSpec


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name; raise if two collide."""
    names = normalized_names(df.columns)
    if names == df.columns:
        return df
    return df.toDF(*names)


def dropped_columns(target_columns: list[str], log_columns: list[str], spec: ChangeSpec) -> list[str]:
    """Target columns (as named in the target) whose normalized name is neither a
    normalized log column nor the target-arrival column. Only schemas are read."""
    log_norm = {normalize_name(c) for c in log_columns}
    keep = log_norm | {normalize_name(spec.target_arrival)}
    return [c for c in target_columns if normalize_name(c) not in keep]


def soft_drop_columns(target: DataFrame, names: list[str], spec: ChangeSpec) -> DataFrame:
    """Set each named column to NULL in every row, keeping the column and its type.

    Key and control columns are never dropped.
    """
    protected = {normalize_name(c) for c in (*spec.keys, *spec.control_columns)}
    bad = [n for n in names if normalize_name(n) in protected]
    if bad:
        raise ValueError(f"refusing to drop key or control columns: {bad}")
    if not names:
        return target
    types = dict(target.dtypes)
    return target.withColumns({n: F.lit(None).cast(types[n]) for n in names})


def evolve_schema(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Append the change columns the target lacks, NULL in every existing row."""
    have = {c.lower() for c in target.columns}
    new = [f for f in changes.schema.fields if f.name.lower() not in have]
    if not new:
        return target
    return target.withColumns({f.name: F.lit(None).cast(f.dataType) for f in new})


def conform_changes(changes: DataFrame, target: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Change rows shaped like target rows: the target's columns in its order and
    types (the target-arrival column left out), NULL where the log has none."""
    by_name = {c.lower(): c for c in changes.columns}
    types: dict[str, DataType] = {f.name: f.dataType for f in target.schema.fields}
    cols = []
    for name in target.columns:
        if name == spec.target_arrival:
            continue
        src = by_name.get(name.lower())
        if src is None:
            cols.append(F.lit(None).cast(types[name]).alias(name))
        else:
            cols.append(F.col(f"`{src}`").cast(types[name]).alias(name))
    return changes.select(*cols)
