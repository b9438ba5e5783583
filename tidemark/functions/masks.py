"""Change-mask arithmetic as native Spark expressions.

A change mask is a big-endian hexadecimal number in which bit ``b`` (counting
from the least significant bit) says that the source column with ordinal
``b + 1`` changed. Masks can be wider than 64 bits, so they are never cast to
an integer: every test reads one hex digit, which works at any width and
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_MASK_PATTERN = r"^[0-9A-Fa-f]+\z"


def _sql_col(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def is_valid_mask(mask: str | Column) -> Column:
    """True for a non-empty string of hex digits (either case); NULL stays NULL."""
    col = F.col(mask) if isinstance(mask, str) else mask
    return col.rlike(HEX_MASK_PATTERN)


def _bit_sql(m: str, bit: int | str) -> str:
    """SQL text testing bit ``bit`` of the hex string expression ``m``."""
    digit = f"(({bit}) div 4)"
    return (
        f"(length({m}) > {digit} AND "
        f"(shiftright(CAST(conv(substring({m}, length({m}) - {digit}, 1), 16, 10) AS INT), "
        f"CAST(({bit}) % 4 AS INT)) & 1) = 1)"
    )


def mask_bit_set(mask: str, bit: int) -> Column:
    """True when the valid mask in column ``mask`` sets ``bit``; false otherwise.

    NULL, empty and non-hex masks never set a bit.
    """
    m = _sql_col(mask)
    return F.expr(
        f"CASE WHEN {m} RLIKE r'{HEX_MASK_PATTERN}' THEN {_bit_sql(m, int(bit))} ELSE false END"
    )


def any_bit_set(mask: str, bits: Iterable[int]) -> Column:
    """True when the valid mask sets at least one of ``bits``; false for no bits."""
    bits = sorted({int(b) for b in bits})
    if not bits:
        return F.lit(False)
    m = _sql_col(mask)
    tests = " OR ".join(_bit_sql(m, b) for b in bits)
    return F.expr(f"CASE WHEN {m} RLIKE r'{HEX_MASK_PATTERN}' THEN ({tests}) ELSE false END")


def decode_mask(mask: str) -> Column:
    """Ordinals (bit + 1) of every set bit, ascending, as ``array<int>``.

    An empty mask gives an empty array; NULL or non-hex text gives NULL.
    """
    m = _sql_col(mask)
    return F.expr(
        f"CASE WHEN {m} IS NULL THEN CAST(NULL AS ARRAY<INT>) "
        f"WHEN {m} = '' THEN CAST(array() AS ARRAY<INT>) "
        f"WHEN NOT ({m} RLIKE r'{HEX_MASK_PATTERN}') THEN CAST(NULL AS ARRAY<INT>) "
        f"ELSE filter(sequence(1, length({m}) * 4), o -> {_bit_sql(m, 'o - 1')}) END"
    )


def mask_bit_width(mask: str | Column) -> Column:
    """Number of binary digits of the mask's value; 1 when the value is 0."""
    col = F.col(mask) if isinstance(mask, str) else mask
    stripped = F.regexp_replace(col, "^0+", "")
    first = F.substring(stripped, 1, 1)
    first_bits = F.length(F.bin(F.conv(first, 16, 10).cast("bigint")))
    return (
        F.when(col.isNull(), F.lit(None).cast("int"))
        .when(F.length(stripped) == 0, F.lit(1))
        .otherwise((F.length(stripped) - 1) * 4 + first_bits)
        .cast("int")
    )
