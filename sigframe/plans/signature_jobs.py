"""Jobs over signature metadata: filters, frequency subsets and summaries.

Each job takes ``(spark, data_dir)`` plus keyword parameters with defaults,
reads the tables it needs from ``data_dir`` and returns a DataFrame. The
``*_SQL`` constants state the same results in plain SQL over tables
registered under their names; the tests compare each job with its SQL.

Default value lists: doses 0.37 and 10 (micromolar) and times 6 and 24
(hours) are the assay's standard design points. Cell and compound lists
default to the most frequent values of the table itself, so the jobs select
real rows whatever the data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.operators import approx, filters, frequency, stats
from sigframe.plans import data
from sigframe.session import run_folder
from sigframe.sources.sinks import write_table

log = logging.getLogger(__name__)

SIGNATURE_COLUMNS = (
    "sig_id",
    "cell_id",
    "pert_id",
    "pert_type",
    "pert_dose",
    "pert_dose_unit",
    "pert_time",
    "pert_time_unit",
)

DEFAULT_DOSES = (0.37, 10)
DEFAULT_TIMES = (6, 24)


def _signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return data.signature_info(spark, data_dir)


def _out(df: DataFrame) -> DataFrame:
    return df.select(*SIGNATURE_COLUMNS)


def most_frequent_of(sigs: DataFrame, role: str, k: int) -> list:
    """The ``k`` most frequent values of a role (a bounded top-k)."""
    return [v for v, _ in frequency.top_values(sigs, filters.DEFAULT_ROLES.column(role), k)]


# Rows of sig_info as the filters return them.
_SIG_COLS = "sig_id, cell_id, pert_id, pert_type, pert_dose, pert_dose_unit, pert_time, pert_time_unit"


def _top_sql(column: str, k: int, table: str = "sig_info") -> str:
    return (
        f"SELECT {column} AS value FROM {table} GROUP BY {column} "
        f"ORDER BY count(*) DESC, min(line_no) ASC, {column} ASC NULLS FIRST LIMIT {k}"
    )


def filter_cell_lines(spark: SparkSession, data_dir: str, cells: Sequence | None = None) -> DataFrame:
    """Signatures whose cell line is in ``cells`` (default: the two most frequent cell lines)."""
    sigs = _signatures(spark, data_dir)
    cells = most_frequent_of(sigs, "cell", 2) if cells is None else cells
    return _out(filters.filter_values(sigs, "cell", cells))


FILTER_CELL_LINES_SQL = f"""
SELECT {_SIG_COLS} FROM sig_info s
WHERE EXISTS (SELECT 1 FROM ({_top_sql('cell_id', 2)}) t WHERE t.value IS NOT DISTINCT FROM s.cell_id)
"""


def filter_compounds(spark: SparkSession, data_dir: str, compounds: Sequence | None = None) -> DataFrame:
    """Signatures whose compound is in ``compounds`` (default: the three most frequent)."""
    sigs = _signatures(spark, data_dir)
    compounds = most_frequent_of(sigs, "compound", 3) if compounds is None else compounds
    return _out(filters.filter_values(sigs, "compound", compounds))


FILTER_COMPOUNDS_SQL = f"""
SELECT {_SIG_COLS} FROM sig_info s
WHERE EXISTS (SELECT 1 FROM ({_top_sql('pert_id', 3)}) t WHERE t.value IS NOT DISTINCT FROM s.pert_id)
"""


def filter_doses(spark: SparkSession, data_dir: str, doses: Sequence = DEFAULT_DOSES) -> DataFrame:
    """Signatures whose dose is in ``doses`` (numbers by value)."""
    return _out(filters.filter_values(_signatures(spark, data_dir), "dose", doses))


FILTER_DOSES_SQL = f"SELECT {_SIG_COLS} FROM sig_info WHERE pert_dose IN (0.37, 10)"


def filter_times(spark: SparkSession, data_dir: str, times: Sequence = DEFAULT_TIMES) -> DataFrame:
    """Signatures whose time is in ``times`` (24 equals 24.0)."""
    return _out(filters.filter_values(_signatures(spark, data_dir), "time", times))


FILTER_TIMES_SQL = f"SELECT {_SIG_COLS} FROM sig_info WHERE pert_time IN (6, 24)"


def filter_dose_range(spark: SparkSession, data_dir: str, dose_min: int = 0, dose_max: int = 5) -> DataFrame:
    """Signatures with ``dose_min < pert_dose < dose_max`` (open ends)."""
    return _out(filters.filter_range(_signatures(spark, data_dir), "dose", dose_min, dose_max))


FILTER_DOSE_RANGE_SQL = f"SELECT {_SIG_COLS} FROM sig_info WHERE pert_dose > 0 AND pert_dose < 5 AND NOT isnan(pert_dose)"


def _chain_lists(sigs: DataFrame, cells, compounds, doses, times) -> dict:
    return {
        "cells": most_frequent_of(sigs, "cell", 3) if cells == "top" else cells,
        "compounds": compounds,
        "doses": doses,
        "times": times,
    }


def filter_signature_chain(
    spark: SparkSession,
    data_dir: str,
    cells: Sequence | str | None = "top",
    compounds: Sequence | None = None,
    doses: Sequence | None = DEFAULT_DOSES,
    times: Sequence | None = DEFAULT_TIMES,
    out_path: str | None = None,
) -> DataFrame:
    """Filter chain job: cell, compound, dose, time stages; log the funnel; write the rows.

    ``cells='top'`` (default) uses the three most frequent cell lines; an
    unset list (``None``) is no stage. The kept rows are written to
    ``out_path`` (default: a new folder below the shared folder) and read
    back from there.
    """
    sigs = _signatures(spark, data_dir)
    lists = _chain_lists(sigs, cells, compounds, doses, times)
    for row in filters.filter_funnel(sigs, **lists).orderBy("step").collect():
        log.info("stage %d %s: %d rows", row["step"], row["stage"], row["n_rows"])
    out_path = out_path or run_folder(spark, "filter-signature-chain")
    write_table(_out(filters.filter_signatures(sigs, **lists)), out_path)
    return spark.read.schema(_out(sigs).schema).parquet(out_path)


_CHAIN_WHERE = f"""
EXISTS (SELECT 1 FROM ({_top_sql('cell_id', 3)}) t WHERE t.value IS NOT DISTINCT FROM s.cell_id)
"""

FILTER_SIGNATURE_CHAIN_SQL = f"""
SELECT {_SIG_COLS} FROM sig_info s
WHERE {_CHAIN_WHERE} AND pert_dose IN (0.37, 10) AND pert_time IN (6, 24)
"""


def signature_filter_funnel(
    spark: SparkSession,
    data_dir: str,
    cells: Sequence | str | None = "top",
    compounds: Sequence | None = None,
    doses: Sequence | None = DEFAULT_DOSES,
    times: Sequence | None = DEFAULT_TIMES,
) -> DataFrame:
    """Row counts of the filter chain stage by stage, in one pass."""
    sigs = _signatures(spark, data_dir)
    return filters.filter_funnel(sigs, **_chain_lists(sigs, cells, compounds, doses, times))


SIGNATURE_FILTER_FUNNEL_SQL = f"""
SELECT 0 AS step, 'input' AS stage, count(*) AS n_rows FROM sig_info
UNION ALL SELECT 1, 'cell', count(*) FROM sig_info s WHERE {_CHAIN_WHERE}
UNION ALL SELECT 2, 'dose', count(*) FROM sig_info s WHERE {_CHAIN_WHERE} AND pert_dose IN (0.37, 10)
UNION ALL SELECT 3, 'time', count(*) FROM sig_info s
  WHERE {_CHAIN_WHERE} AND pert_dose IN (0.37, 10) AND pert_time IN (6, 24)
"""


def signature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct cells, compounds, doses and times of the signature table."""
    return stats.signature_stats(_signatures(spark, data_dir))


def _stats_sql(table: str) -> str:
    def nd(c: str) -> str:
        return f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"

    return f"""
SELECT count(*) AS n_rows, {nd('cell_id')} AS n_cells, {nd('pert_id')} AS n_compounds,
       {nd('pert_dose')} AS n_doses, {nd('pert_time')} AS n_times
FROM {table}
"""


SIGNATURE_STATISTICS_SQL = _stats_sql("sig_info")


def approx_signature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signature statistics with sketch-based distinct counts (exact row count)."""
    return approx.approx_signature_stats(_signatures(spark, data_dir))


# Below 16,384 distinct values per column the sketches are exact.
APPROX_SIGNATURE_STATISTICS_SQL = SIGNATURE_STATISTICS_SQL


def approx_frequent_compounds(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Approximate ``n`` most frequent compounds with estimated counts."""
    out = approx.approx_frequent(_signatures(spark, data_dir), "pert_id", n)
    return out.select("rank", F.col("value").alias("pert_id"), "n_rows_est")


# With fewer distinct compounds per task than summary counters the
# estimates are exact.
APPROX_FREQUENT_COMPOUNDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, pert_id ASC NULLS FIRST) AS INTEGER) AS rank,
       pert_id, count(*) AS n_rows_est
FROM sig_info GROUP BY pert_id ORDER BY count(*) DESC, pert_id ASC NULLS FIRST LIMIT 10
"""


def _value_text(column: str) -> str:
    return f"CASE WHEN isnan(TRY_CAST({column} AS DOUBLE)) THEN 'NaN' ELSE CAST({column} AS VARCHAR) END"


def most_frequent_values(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top-``n`` cell lines, compounds and doses with their counts."""
    return frequency.most_frequent(_signatures(spark, data_dir), n)


def _ranked_sql(column: str) -> str:
    return f"""
SELECT value, n_rows, row_number() OVER (ORDER BY n_rows DESC, first_pos ASC, value ASC NULLS FIRST) AS r
FROM (SELECT {column} AS value, count(*) AS n_rows, min(line_no) AS first_pos FROM sig_info GROUP BY {column})
"""


MOST_FREQUENT_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{role}' AS role, CAST(r AS INTEGER) AS rank,
        CASE WHEN value IS NULL THEN NULL ELSE {_value_text('value') if role == 'dose' else 'value'} END AS value,
        n_rows FROM ({_ranked_sql(col)}) WHERE r <= 3"""
    for role, col in (("cell", "cell_id"), ("compound", "pert_id"), ("dose", "pert_dose"))
)


def top_n_cell_lines(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Signatures of the ``n`` most frequent cell lines (a too-large ``n`` warns)."""
    return _out(frequency.filter_top_n_cells(_signatures(spark, data_dir), n))


TOP_N_CELL_LINES_SQL = f"""
SELECT {_SIG_COLS} FROM sig_info s
WHERE EXISTS (SELECT 1 FROM ({_top_sql('cell_id', 3)}) t WHERE t.value IS NOT DISTINCT FROM s.cell_id)
"""


def top_n_by_role(spark: SparkSession, data_dir: str, role: str = "compound", n: int = 3) -> DataFrame:
    """Signatures whose role value is among the ``n`` most frequent (too-large ``n`` fails)."""
    return _out(frequency.filter_top_n(_signatures(spark, data_dir), role, n, on_excess="error"))


TOP_N_BY_ROLE_SQL = FILTER_COMPOUNDS_SQL


def frequency_rank_slice(spark: SparkSession, data_dir: str, role: str = "cell", start: int = 1, end: int = 4) -> DataFrame:
    """Signatures whose role value ranks in ``[start, end)`` of the frequency order."""
    return _out(frequency.filter_rank_slice(_signatures(spark, data_dir), role, start, end))


FREQUENCY_RANK_SLICE_SQL = f"""
SELECT {_SIG_COLS} FROM sig_info s
WHERE EXISTS (SELECT 1 FROM ({_ranked_sql('cell_id')}) t
              WHERE t.r > 1 AND t.r <= 4 AND t.value IS NOT DISTINCT FROM s.cell_id)
"""


def role_frequency_ranking(spark: SparkSession, data_dir: str, role: str = "dose") -> DataFrame:
    """Full frequency ranking of one role's values, 0-based."""
    return frequency.frequency_ranking(_signatures(spark, data_dir), role)


ROLE_FREQUENCY_RANKING_SQL = f"""
SELECT CAST(r - 1 AS INTEGER) AS rank, CASE WHEN value IS NULL THEN NULL ELSE {_value_text('value')} END AS value,
       n_rows FROM ({_ranked_sql('pert_dose')})
"""


def flagship_top_cells_low_dose(spark: SparkSession, data_dir: str, n: int = 3, dose_min: int = 0, dose_max: int = 5) -> DataFrame:
    """Statistics of the signatures of the ``n`` most frequent cell lines with a low dose."""
    sigs = _signatures(spark, data_dir)
    kept = filters.filter_range(frequency.filter_top_n_cells(sigs, n), "dose", dose_min, dose_max)
    return stats.signature_stats(kept)


FLAGSHIP_TOP_CELLS_LOW_DOSE_SQL = _stats_sql(
    f"""(SELECT * FROM sig_info s
     WHERE EXISTS (SELECT 1 FROM ({_top_sql('cell_id', 3)}) t WHERE t.value IS NOT DISTINCT FROM s.cell_id)
       AND pert_dose > 0 AND pert_dose < 5 AND NOT isnan(pert_dose))"""
)


def top_compounds_in_top_cell(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Signatures of the ``n`` most frequent compounds within the most frequent cell line."""
    return _out(frequency.top_compounds_in_top_cell(_signatures(spark, data_dir), n))


TOP_COMPOUNDS_IN_TOP_CELL_SQL = f"""
WITH cell AS (SELECT * FROM sig_info s
              WHERE EXISTS (SELECT 1 FROM ({_top_sql('cell_id', 1)}) t WHERE t.value IS NOT DISTINCT FROM s.cell_id))
SELECT {_SIG_COLS} FROM cell c
WHERE EXISTS (SELECT 1 FROM ({_top_sql('pert_id', 3, 'cell')}) t WHERE t.value IS NOT DISTINCT FROM c.pert_id)
"""


def compound_cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compound: distinct cell lines, signatures and distinct doses."""
    return stats.compound_cell_coverage(_signatures(spark, data_dir))


_COMPOUND_SIGS = "(SELECT * FROM sig_info WHERE pert_type = 'trt_cp' AND pert_dose_unit IS DISTINCT FROM '-666')"

COMPOUND_CELL_COVERAGE_SQL = f"""
SELECT pert_id, count(DISTINCT cell_id) AS n_cells, count(*) AS n_signatures,
       count(DISTINCT CASE WHEN NOT isnan(pert_dose) THEN pert_dose END) AS n_doses
FROM {_COMPOUND_SIGS} GROUP BY pert_id
"""


def cell_compound_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signature counts per cell line and compound: the design coverage of the assay."""
    return stats.cell_compound_counts(_signatures(spark, data_dir))


CELL_COMPOUND_COUNTS_SQL = f"""
SELECT cell_id, pert_id, count(*) AS n_signatures,
       count(DISTINCT CASE WHEN NOT isnan(pert_dose) THEN pert_dose END) AS n_doses,
       count(DISTINCT CASE WHEN NOT isnan(pert_time) THEN pert_time END) AS n_times
FROM {_COMPOUND_SIGS} GROUP BY cell_id, pert_id
"""


def dose_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signature counts per compound, dose and time."""
    return stats.dose_time_grid(_signatures(spark, data_dir))


DOSE_TIME_GRID_SQL = f"""
SELECT pert_id, pert_dose, pert_time, count(*) AS n_rows, count(DISTINCT cell_id) AS n_cells
FROM {_COMPOUND_SIGS} GROUP BY pert_id, pert_dose, pert_time
"""


def filter_dose_unit_level5(spark: SparkSession, data_dir: str, pert_type: str = filters.COMPOUND_TYPE) -> DataFrame:
    """Signatures of one type after the level-5 unit rule (compounds drop the sentinel unit)."""
    return filters.filter_dose_unit(_signatures(spark, data_dir), 5, pert_type).select(
        "sig_id", "pert_type", "pert_dose", "pert_dose_unit"
    )


FILTER_DOSE_UNIT_LEVEL5_SQL = """
SELECT sig_id, pert_type, pert_dose, pert_dose_unit FROM sig_info
WHERE pert_type = 'trt_cp' AND pert_dose_unit IS DISTINCT FROM '-666'
"""


def filter_single_cell_line(
    spark: SparkSession, data_dir: str, pert_type: str = filters.COMPOUND_TYPE, cell_line: str | None = None
) -> DataFrame:
    """Compound signatures after the level-5 rules, optionally of one cell line."""
    return _out(filters.filter_single_cell_line(_signatures(spark, data_dir), pert_type, cell_line))


FILTER_SINGLE_CELL_LINE_SQL = f"""
SELECT {_SIG_COLS} FROM sig_info WHERE pert_type = 'trt_cp' AND pert_dose_unit IS DISTINCT FROM '-666'
"""
