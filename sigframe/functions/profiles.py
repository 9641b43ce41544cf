"""Column expressions on expression profiles (``ARRAY<FLOAT>``).

Everything here is a built-in higher-order expression, so it runs inside
whole-stage code generation on the executors with no Python in the loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def take_positions(profile: str | Column, positions: Sequence[int]) -> Column:
    """Elements of ``profile`` at 0-based ``positions``, in the given order.

    A position past the end of a short profile gives a null element; NaN
    stays NaN. The positions are a literal array, so the expression costs
    one array allocation per row and no join.
    """
    col = F.col(profile) if isinstance(profile, str) else profile
    idx = F.array(*[F.lit(int(p)) for p in positions]) if positions else F.array().cast("array<int>")
    return F.transform(idx, lambda i: F.get(col, i))


def profile_length(profile: str | Column) -> Column:
    """Number of values of a profile; null for a null profile."""
    col = F.col(profile) if isinstance(profile, str) else profile
    return F.when(col.isNotNull(), F.size(col))
