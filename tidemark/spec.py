"""Settings shared by every change-data-capture operator."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from enum import Enum


class KeyLayout(str, Enum):
    """How key-column ordinals map to change-mask bits.

    FIXED: ordinal ``i`` is tested at bit ``i - 1 + bit_offset`` whatever the
    masks in the batch look like.

    BATCH_RELATIVE: the bit moves with the widest mask in the batch. With
    ``N`` the bit width of the greatest mask (in string order) and ``M`` the
    greatest aligned ordinal, ``m = min(M, N)``; ordinal ``i`` is tested at
    bit ``(i - 1) + (N - m)`` and only when ``i < m``. This reproduces a
    classification some existing pipelines rely on, misses included.
    """

    FIXED = "fixed"
    BATCH_RELATIVE = "batch_relative"


@dataclass(frozen=True)
class ChangeSpec:
    """Key columns, control-column names and refresh options.

    ``keys`` are compared with ``=`` by default, so a NULL key never matches a
    target row; ``null_safe_keys`` switches to ``<=>``.
    ``tie_break_on_seq`` lets a change whose effective time equals the
    target's win when its sequence is greater.
    """

    keys: tuple[str, ...]
    oper: str = "header__change_oper"
    seq: str = "header__change_seq"
    mask: str = "header__change_mask"
    change_ts: str = "header__timestamp"
    load_ts: str = "data_carga_utc"
    arrival: str = "data_entrada_raw_utc"
    target_arrival: str = "data_entrada_silver_utc"
    header_prefix: str = "header__"
    layout: KeyLayout = KeyLayout.FIXED
    bit_offset: int = 0
    tie_break_on_seq: bool = False
    null_safe_keys: bool = False
    apply_ops: tuple[str, ...] = field(default=("I", "U", "D"))
    before_op: str = "B"
    update_op: str = "U"
    delete_op: str = "D"

    def __post_init__(self) -> None:
        keys = tuple(k.strip() for k in self.keys if k and k.strip())
        if not keys:
            raise ValueError("a change spec needs at least one key column")
        object.__setattr__(self, "keys", keys)

    def with_options(self, **changes) -> "ChangeSpec":
        return replace(self, **changes)

    @property
    def control_columns(self) -> tuple[str, ...]:
        return (self.oper, self.seq, self.mask, self.change_ts, self.load_ts,
                self.arrival, self.target_arrival)


def parse_key_list(text: str | None) -> list[str]:
    """Split a comma-separated key list as typed by people.

    Parts are trimmed and lower-cased; empty parts are dropped, so
    ``"BRANCH_ID, account_no,"`` gives ``["branch_id", "account_no"]``.
    """
    if text is None:
        return []
    return [p.strip().lower() for p in text.split(",") if p.strip()]
