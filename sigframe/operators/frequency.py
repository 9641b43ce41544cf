"""Value frequencies of a role and the subsets they select.

Frequency of a value = number of rows holding it; null is one value and all
NaN are one value (Spark's grouping normalises NaN). Ties in frequency go to
the value whose first row (smallest order column, ``line_no``) comes first.

Plan shape: a partial (map-side) plus final hash aggregate on the role column
only, then a bounded top-k (``TakeOrderedAndProject``). The chosen keys are at
most ``n`` values; up to ``MAX_LITERAL_KEYS`` they return to the driver and
become a hash ``INSET`` filter, so the selecting pass over the data is a plain
scan with no shuffle. Larger key sets stay distributed and select rows with a
null-safe semi join.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigframe.functions.membership import is_numeric, key_match
from sigframe.operators.ordering import with_position
from sigframe.schema import DEFAULT_ROLES, Roles

# Key sets up to this size are applied as literal predicates.
MAX_LITERAL_KEYS = 10_000


def value_frequencies(df: DataFrame, column: str, order_col: str | None = "line_no") -> DataFrame:
    """``(value, n_rows, first_pos)`` per distinct value of ``column``."""
    first = F.min(order_col) if order_col and order_col in df.columns else F.lit(None).cast("long")
    return df.groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows"), first.alias("first_pos")
    )


def frequency_order() -> list[Column]:
    """Decreasing frequency, then first occurrence, then value (nulls first)."""
    return [F.col("n_rows").desc(), F.col("first_pos").asc_nulls_last(), F.col("value").asc_nulls_first()]


def top_values(df: DataFrame, column: str, n: int, order_col: str | None = "line_no") -> list[tuple]:
    """The ``n`` most frequent ``(value, n_rows)`` pairs, most frequent first."""
    if n <= 0:
        return []
    rows = value_frequencies(df, column, order_col).orderBy(*frequency_order()).limit(n).collect()
    return [(r["value"], r["n_rows"]) for r in rows]


def _keys_frame(df: DataFrame, column: str, start: int, end: int, order_col: str | None) -> DataFrame:
    """Distributed keys ranked ``[start, end)``, for key sets too large to collect."""
    ranked = with_position(value_frequencies(df, column, order_col), frequency_order(), "rank")
    return ranked.filter((F.col("rank") >= start) & (F.col("rank") < end)).select("value")


def _select_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    return df.join(keys, df[column].eqNullSafe(keys["value"]), "left_semi")


def filter_top_n(
    df: DataFrame,
    role: str,
    n: int = 3,
    on_excess: str = "error",
    roles: Roles = DEFAULT_ROLES,
) -> DataFrame:
    """Rows whose role value is among the ``n`` most frequent values.

    ``n <= 0`` keeps nothing. When ``n`` exceeds the number of distinct
    values, ``on_excess`` decides: ``'error'`` raises, ``'warn'`` warns and
    keeps every row, ``'ignore'`` keeps every row.
    """
    column = roles.column(role)
    if n <= 0:
        return df.limit(0)
    if n <= MAX_LITERAL_KEYS:
        top = top_values(df, column, n, roles.order)
        if len(top) < n:
            _excess(on_excess, n, len(top), role)
        return df.filter(key_match(column, [v for v, _ in top]))
    ndv = value_frequencies(df, column, roles.order).count()
    if n > ndv:
        _excess(on_excess, n, ndv, role)
    return _select_keys(df, column, _keys_frame(df, column, 0, n, roles.order))


def _excess(on_excess: str, n: int, ndv: int, role: str) -> None:
    msg = f"n={n} exceeds the {ndv} distinct values of {role}"
    if on_excess == "error":
        raise ValueError(msg)
    if on_excess == "warn":
        warnings.warn(msg, stacklevel=3)


def filter_top_n_cells(df: DataFrame, n: int = 3, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Rows of the ``n`` most frequent cell lines; a too-large ``n`` only warns."""
    return filter_top_n(df, "cell", n, on_excess="warn", roles=roles)


def filter_rank_slice(
    df: DataFrame,
    role: str,
    start: int = 0,
    end: int = 3,
    strict: bool = True,
    roles: Roles = DEFAULT_ROLES,
) -> DataFrame:
    """Rows whose role value ranks in ``[start, end)`` of the frequency order.

    Slice rules are Python's: 0-based, negative positions count from the end,
    out-of-range parts are dropped. ``start > end`` fails. With ``strict``
    (the default) ``end`` must be below the number of distinct values; time
    is refused there, as in the original tool. ``strict=False`` allows time
    and clips ``end``.
    """
    column = roles.column(role)
    if strict and column == roles.time:
        raise ValueError("rank slices are defined for cell, compound and dose only")
    if start > end:
        raise ValueError(f"start {start} must not exceed end {end}")
    if start >= 0 and end >= 0 and end + 1 <= MAX_LITERAL_KEYS:
        top = top_values(df, column, end + 1, roles.order)
        if strict and len(top) <= end:
            raise ValueError(f"end {end} must be below the {len(top)} distinct values of {role}")
        keys = [v for v, _ in top[start:end]]
        return df.filter(key_match(column, keys))
    ndv = value_frequencies(df, column, roles.order).count()
    if strict and not end < ndv:
        raise ValueError(f"end {end} must be below the {ndv} distinct values of {role}")
    lo, hi, _ = slice(start, end).indices(ndv)
    if hi - lo <= 0:
        return df.limit(0)
    return _select_keys(df, column, _keys_frame(df, column, lo, hi, roles.order))


def frequency_ranking(df: DataFrame, role: str, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Full ranking ``(rank, value, n_rows)`` of one role's values.

    ``rank`` is 0-based in decreasing frequency with the first-occurrence tie
    rule; ``value`` is the text form (numbers as the decimal text of the
    double, null stays null). Computed as a distributed sort, never in one task.
    """
    column = roles.column(role)
    ranked = with_position(value_frequencies(df, column, roles.order), frequency_order(), "rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        F.col("value").cast("string").alias("value"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def _as_text(df: DataFrame, column: str) -> Column:
    """Text form of a role value; -0.0 is folded into 0.0 so text groups as the numbers do."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        c = F.when(c == F.lit(0.0), F.lit(0.0)).otherwise(c)
    return c.cast("string")


def _as_number(df: DataFrame, column: str) -> Column:
    """Numeric sort key of a role value (null for text roles)."""
    if is_numeric(df.schema[column].dataType):
        return F.col(column).cast("double")
    return F.lit(None).cast("double")


def most_frequent(
    df: DataFrame,
    n: int = 3,
    role_list: Sequence[str] = ("cell", "compound", "dose"),
    roles: Roles = DEFAULT_ROLES,
) -> DataFrame:
    """Top-``n`` values per role as ``(role, rank, value, n_rows)``; rank 1 is the most frequent.

    One scan: each row gives one ``(role, value)`` pair per role, one
    partial+final aggregate counts them, and a row-number filter per role
    keeps the top ``n``. Spark plans that filter as a group limit applied
    inside each task before the shuffle, so only ``n`` rows per role and
    task move (for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``,
    1,000 by default; above it each role's distinct values are ranked in one
    task). ``n <= 0`` gives no rows; ``n`` above the number of distinct
    values gives them all.
    """
    if n <= 0:
        return df.sparkSession.createDataFrame([], "role string, rank int, value string, n_rows bigint")
    order = F.col(roles.order) if roles.order and roles.order in df.columns else F.lit(None).cast("long")
    pairs = [
        F.struct(
            F.lit(role).alias("role"),
            _as_text(df, roles.column(role)).alias("value"),
            _as_number(df, roles.column(role)).alias("number"),
        )
        for role in role_list
    ]
    exploded = df.select(F.inline(F.array(*pairs)), order.alias("_order"))
    freq = exploded.groupBy("role", "value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("_order").alias("first_pos"), F.min("number").alias("number")
    )
    by_role = Window.partitionBy("role").orderBy(
        F.col("n_rows").desc(),
        F.col("first_pos").asc_nulls_last(),
        F.col("number").asc_nulls_first(),
        F.col("value").asc_nulls_first(),
    )
    ranked = freq.withColumn("rank", F.row_number().over(by_role)).filter(F.col("rank") <= F.lit(n))
    return ranked.select(
        "role", F.col("rank").cast("int").alias("rank"), "value", F.col("n_rows").cast("long").alias("n_rows")
    )


def top_compounds_in_top_cell(df: DataFrame, n: int = 3, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Rows of the ``n`` most frequent compounds within the single most frequent cell line.

    Compound frequencies are counted within that cell's rows only; ``n``
    above the number of distinct compounds keeps all of them.
    """
    top_cell = top_values(df, roles.cell, 1, roles.order)
    if not top_cell or n <= 0:
        return df.limit(0)
    in_cell = df.filter(key_match(roles.cell, [top_cell[0][0]]))
    return filter_top_n(in_cell, "compound", n, on_excess="ignore", roles=roles)
