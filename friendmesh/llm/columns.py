"""Keeping a table's other columns out of an operator's way."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_apart(docs: DataFrame, used: Sequence[str]) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``docs`` with all columns but ``used`` under names that no operator uses, and a function that undoes it.

    So a column of ``docs`` that is named like one the operator adds keeps its values.
    The function takes names of added columns to keep.
    """
    names = {c: c if c in used else f"kept {i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), lambda df, *added: df.select(*[F.col(f"`{now}`").alias(c) for c, now in names.items()], *added)
