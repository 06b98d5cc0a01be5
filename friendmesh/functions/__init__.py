"""Column expressions shared by the readers and operators."""

from friendmesh.functions.ids import (
    parse_long_id,
    split_dropping_trailing,
    strip_one_trailing_cr,
)

__all__ = ["parse_long_id", "split_dropping_trailing", "strip_one_trailing_cr"]
