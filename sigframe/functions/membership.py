"""Membership predicates with exact, kind-aware matching.

A value list may mix kinds. Strings match a string column exactly (case, white
space and Unicode form count); numbers match a numeric column by value, so 24
equals 24.0. A ``None`` element matches null; NaN in the list matches nothing.
Elements of the other kind match nothing instead of failing a cast, which is
what an ANSI-mode ``isin`` would do.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from numbers import Real

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def _as_list(values: Iterable) -> list:
    if isinstance(values, (str, bytes)):
        raise TypeError("values must be a list of values, not a single string")
    return list(values)


def literal_partition(values: Iterable, dtype: T.DataType) -> tuple[list, bool]:
    """Split ``values`` into literals of the column's kind and a null flag."""
    keep: list = []
    has_null = False
    numeric = is_numeric(dtype)
    whole = isinstance(dtype, T.IntegralType)
    for v in _as_list(values):
        if v is None:
            has_null = True
        elif numeric and isinstance(v, Real):
            fv = float(v)
            if whole:
                # Whole numbers compare as such: a fraction would turn the column into doubles.
                if math.isfinite(fv) and v == int(v) and -(1 << 63) <= int(v) < 1 << 63:
                    keep.append(int(v))
            elif not math.isnan(fv):
                keep.append(int(v) if isinstance(v, bool) else v)
        elif not numeric and isinstance(v, str) and isinstance(dtype, T.StringType):
            keep.append(v)
    return keep, has_null


def in_list(column: str | Column, dtype: T.DataType, values: Iterable) -> Column:
    """Predicate: the column's value is in ``values`` (rules in the module doc).

    Never null: rows with a null value give false unless the list has ``None``.
    Large lists become Spark's hash-based ``INSET``.
    """
    col = F.col(column) if isinstance(column, str) else column
    keep, has_null = literal_partition(values, dtype)
    pred = F.lit(False)
    if keep:
        if is_numeric(dtype):
            lits = [float(v) for v in keep] if isinstance(dtype, (T.FloatType, T.DoubleType)) else keep
        else:
            lits = keep
        # "not null and in list" is never null and, unlike coalesce(...), is
        # pushed into the Parquet scan as IsNotNull + In.
        pred = col.isNotNull() & col.isin(lits)
    if has_null:
        pred = pred | col.isNull()
    return pred


def key_match(column: str | Column, keys: Iterable) -> Column:
    """Predicate: the column equals one of ``keys`` taken from the column itself.

    Used for frequency keys, where null is one value and all NaN are one value,
    so a null key keeps null rows and a NaN key keeps NaN rows.
    """
    col = F.col(column) if isinstance(column, str) else column
    keys = list(keys)
    plain = [k for k in keys if k is not None and not (isinstance(k, float) and math.isnan(k))]
    pred = F.lit(False)
    if plain:
        pred = col.isNotNull() & col.isin(plain)
    if any(k is None for k in keys):
        pred = pred | col.isNull()
    if any(isinstance(k, float) and math.isnan(k) for k in keys):
        pred = pred | F.coalesce(F.isnan(col), F.lit(False))
    return pred
