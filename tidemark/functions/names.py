"""Normalization of landed column names to the names current-state tables use."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

_OUTSIDE = re.compile(r"[^a-z0-9_]")


def normalize_name(name: str) -> str:
    """Trim, decompose accented letters and drop the accents, lower-case, then
    turn every character outside ``a-z``, ``0-9`` and ``_`` into ``_``.

    ``"Razão Social"`` becomes ``"razao_social"``; applying it twice changes
    nothing.
    """
    text = unicodedata.normalize("NFD", name.strip())
    text = "".join(ch for ch in text if not unicodedata.combining(ch))
    return _OUTSIDE.sub("_", text.lower())


def normalized_names(names: Iterable[str]) -> list[str]:
    """Normalize a list of names, refusing two that would collide."""
    names = list(names)
    out = [normalize_name(n) for n in names]
    seen: dict[str, str] = {}
    for src, norm in zip(names, out):
        if norm in seen:
            raise ValueError(
                f"columns {seen[norm]!r} and {src!r} both normalize to {norm!r}"
            )
        seen[norm] = src
    return out
