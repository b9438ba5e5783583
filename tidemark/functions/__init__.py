"""Column expressions shared by the operators: masks, times, sequences, names."""

from tidemark.functions.changes import effective_time, key_condition, seq_number
from tidemark.functions.masks import (
    any_bit_set,
    decode_mask,
    is_valid_mask,
    mask_bit_set,
    mask_bit_width,
)
from tidemark.functions.names import normalize_name, normalized_names

__all__ = [
    "any_bit_set",
    "decode_mask",
    "effective_time",
    "is_valid_mask",
    "key_condition",
    "mask_bit_set",
    "mask_bit_width",
    "normalize_name",
    "normalized_names",
    "seq_number",
]
