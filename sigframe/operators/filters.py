"""Row filters on signature and sample metadata.

Each filter is one declarative predicate, so Catalyst merges consecutive
filters into one, turns value lists into a hash ``INSET`` and pushes
comparisons on plain columns into the Parquet scan. None of them shuffles.

A membership list longer than ``MAX_LITERAL_VALUES`` is not written into the
plan (which every task receives); it becomes a small table of distinct
values joined to the rows, broadcast up to ``MAX_BROADCAST_VALUES`` values
(its size is known, since the list is given) and a shuffle join beyond.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigframe.functions.membership import in_list, is_numeric, literal_partition
from sigframe.schema import DEFAULT_ROLES, SENTINEL, Roles

COMPOUND_TYPE = "trt_cp"
MICROMOLAR = "um"

# Order of the stages of the signature filter chain.
CHAIN_STAGES = ("cell", "compound", "dose", "time")


# Value lists up to this length are literals in the plan (a hash INSET).
MAX_LITERAL_VALUES = 10_000
# Longer lists up to this length are broadcast as a table of distinct values.
MAX_BROADCAST_VALUES = 1_000_000


def membership(df: DataFrame, column: str, values: Iterable) -> Column:
    """Predicate: ``column`` is in ``values`` (see ``functions.membership``)."""
    return in_list(column, df.schema[column].dataType, values)


def with_membership(df: DataFrame, column: str, values: Iterable, flag: str) -> tuple[DataFrame, Column]:
    """``(frame, predicate)``: the predicate "``column`` is in ``values``" over the frame.

    Short lists give ``df`` itself and a literal predicate. A long list gives
    ``df`` left-joined to the distinct values (numbers compared by value,
    so 24 equals 24.0), which adds the boolean column ``flag``; rows never
    multiply. Matching rules are those of ``functions.membership``.
    """
    values = list(values) if not isinstance(values, (str, bytes)) else values
    dtype = df.schema[column].dataType
    keep, has_null = literal_partition(values, dtype)
    if len(keep) <= MAX_LITERAL_VALUES:
        return df, in_list(column, dtype, values)
    if isinstance(dtype, T.IntegralType):
        rows, kind, left = sorted(set(keep)), "long", F.col(column).cast("long")
    elif is_numeric(dtype):
        rows, kind, left = sorted({float(v) for v in keep}), "double", F.col(column).cast("double")
    else:
        rows, kind, left = sorted(set(keep)), "string", F.col(column)
    table = df.sparkSession.createDataFrame([(v,) for v in rows], f"_value {kind}").withColumn(flag, F.lit(True))
    if len(rows) <= MAX_BROADCAST_VALUES:
        table = F.broadcast(table)
    joined = df.join(table, left == table["_value"], "left").drop("_value")
    pred = F.coalesce(F.col(flag), F.lit(False))
    if has_null:
        pred = pred | F.col(column).isNull()
    return joined, pred


def filter_values(df: DataFrame, role: str, values: Iterable, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Keep rows whose role value (cell, compound, dose, time or a column) is in ``values``.

    An empty list keeps nothing; see ``functions.membership`` for null, NaN
    and mixed-kind rules. Long lists are joined rather than inlined.
    """
    column = roles.column(role)
    framed, pred = with_membership(df, column, values, "_in_list")
    return framed.filter(pred).select(*df.columns)


def filter_range(df: DataFrame, role: str, low: float, high: float, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Keep rows with ``low < value < high``; both ends open.

    Null and NaN values are dropped (NaN sorts above every number in Spark,
    so the upper bound removes it).
    """
    if not low < high:
        raise ValueError(f"the lower bound {low!r} must be below the upper bound {high!r}")
    c = F.col(roles.column(role))
    return df.filter((c > F.lit(low)) & (c < F.lit(high)) & ~F.isnan(c))


def chain_stages(
    df: DataFrame,
    cells: Sequence | None = None,
    compounds: Sequence | None = None,
    doses: Sequence | None = None,
    times: Sequence | None = None,
    roles: Roles = DEFAULT_ROLES,
) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """The set stages of the filter chain, in order, as ``(stage, predicate)`` over a frame.

    An unset list (``None``) adds no stage; an empty list is a stage that
    removes every row. The frame is ``df``, plus a flag column for each
    stage whose list is long enough to be joined.
    """
    lists = {"cell": cells, "compound": compounds, "dose": doses, "time": times}
    stages = []
    framed = df
    for stage in CHAIN_STAGES:
        values = lists[stage]
        if values is not None:
            framed, pred = with_membership(framed, roles.column(stage), values, f"_in_{stage}")
            stages.append((stage, pred))
    return framed, stages


def filter_signatures(
    df: DataFrame,
    cells: Sequence | None = None,
    compounds: Sequence | None = None,
    doses: Sequence | None = None,
    times: Sequence | None = None,
    roles: Roles = DEFAULT_ROLES,
) -> DataFrame:
    """AND of the set membership stages, as one filter."""
    framed, stages = chain_stages(df, cells, compounds, doses, times, roles)
    pred = F.lit(True)
    for _, p in stages:
        pred = pred & p
    return framed.filter(pred).select(*df.columns)


def filter_funnel(
    df: DataFrame,
    cells: Sequence | None = None,
    compounds: Sequence | None = None,
    doses: Sequence | None = None,
    times: Sequence | None = None,
    roles: Roles = DEFAULT_ROLES,
) -> DataFrame:
    """Row counts of the chain stage by stage: ``(step, stage, n_rows)``.

    One pass over the data: a single global aggregate of ``count_if`` over
    the running conjunction, then an unpivot of that one row.
    """
    framed, stages = chain_stages(df, cells, compounds, doses, times, roles)
    aggs = [F.count(F.lit(1)).alias("s0")]
    running = F.lit(True)
    for i, (_, p) in enumerate(stages, start=1):
        running = running & p
        aggs.append(F.count_if(running).alias(f"s{i}"))
    names = ["input"] + [s for s, _ in stages]
    row = framed.agg(*aggs)
    pairs = [F.struct(F.lit(i).alias("step"), F.lit(name).alias("stage"), F.col(f"s{i}").alias("n_rows")) for i, name in enumerate(names)]
    return row.select(F.inline(F.array(*pairs))).select(
        F.col("step").cast("int"), F.col("stage"), F.col("n_rows").cast("long")
    )


def type_exists(df: DataFrame, pert_type: str, column: str = "pert_type") -> bool:
    """True when some row has ``column`` exactly equal to ``pert_type``.

    A pushed-down equality filter plus ``limit(1)``: the scan stops at the
    first match and row groups whose statistics exclude the value are skipped.
    """
    return bool(df.filter(F.col(column) == F.lit(pert_type)).select(column).limit(1).collect())


def require_type(df: DataFrame, pert_type: str, column: str = "pert_type") -> None:
    if not type_exists(df, pert_type, column):
        raise ValueError(f"perturbation type {pert_type!r} does not occur")


def filter_pert_type(df: DataFrame, pert_type: str = COMPOUND_TYPE, validate: bool = True) -> DataFrame:
    """Keep rows of one perturbation type (exact text); fail if it does not occur."""
    if validate:
        require_type(df, pert_type)
    return df.filter(F.col("pert_type") == F.lit(pert_type))


def dose_unit_rule(level: int, pert_type: str = COMPOUND_TYPE, compound_type: str = COMPOUND_TYPE) -> Column:
    """Unit rule of the assembly for one level.

    Level 3 keeps compound rows whose unit is exactly ``'um'``; level 5 drops
    compound rows whose unit is exactly the sentinel (null stays). Other
    perturbation types keep every row.
    """
    if pert_type != compound_type:
        return F.lit(True)
    unit = F.col("pert_dose_unit")
    if level == 3:
        # Never null, and unlike coalesce(...) pushed into the Parquet scan.
        return unit.isNotNull() & (unit == F.lit(MICROMOLAR))
    if level == 5:
        return unit.isNull() | (unit != F.lit(SENTINEL))
    raise ValueError("level must be 3 or 5")


def filter_dose_unit(df: DataFrame, level: int, pert_type: str = COMPOUND_TYPE) -> DataFrame:
    """Rows of ``pert_type`` that pass the unit rule of ``level`` (3 or 5)."""
    return df.filter((F.col("pert_type") == F.lit(pert_type)) & dose_unit_rule(level, pert_type))


def filter_cell_line(df: DataFrame, cell_line: str | None, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Keep rows of one cell line (exact text); ``None`` keeps all."""
    if cell_line is None:
        return df
    return df.filter(F.col(roles.cell) == F.lit(cell_line))


def filter_single_cell_line(df: DataFrame, pert_type: str = COMPOUND_TYPE, cell_line: str | None = None) -> DataFrame:
    """Level-5 type and unit rules, then an optional single cell line."""
    return filter_cell_line(filter_dose_unit(df, 5, pert_type), cell_line)


def filter_touchstone(df: DataFrame, pert_type: str = COMPOUND_TYPE, validate: bool = True) -> DataFrame:
    """Perturbations of one type whose ``is_touchstone`` is 1.

    Without an ``is_touchstone`` column every row of the type is kept; a
    null flag counts as not 1.
    """
    typed = filter_pert_type(df, pert_type, validate)
    if "is_touchstone" not in df.columns:
        return typed
    return typed.filter(F.coalesce(F.col("is_touchstone") == F.lit(1), F.lit(False)))


def filter_in_flags(df: DataFrame, column: str, flags: Iterable) -> DataFrame:
    """Keep rows whose flag is in ``flags``; a ``None`` element keeps null flags."""
    return df.filter(membership(df, column, flags))


def landmark_genes(genes: DataFrame) -> DataFrame:
    """Gene rows whose ``is_lm`` is exactly the text ``'1'``."""
    return genes.filter(F.col("is_lm") == F.lit("1"))
