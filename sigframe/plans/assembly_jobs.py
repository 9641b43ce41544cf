"""Jobs that assemble, annotate, export and store signatures with their profiles.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame; the ``*_SQL`` constants state the same results in plain SQL.
Jobs that must store a table write it below the shared folder (a new folder
per run) and return what they read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigframe import schema as S
from sigframe.operators import annotate, assemble, consensus, dose_time, export, filters, stats
from sigframe.plans import data
from sigframe.session import run_folder
from sigframe.sources.sinks import read_signatures, write_signatures, write_split

LEVEL5_COLUMNS = (*S.SIGNATURE_META, "profile", "sig_id")
LEVEL3_COLUMNS = ("sample_id", *S.SIGNATURE_META, "profile")

# Landmark positions of the gene table as a list, ascending.
_LM = "(SELECT list(gene_idx ORDER BY gene_idx) FROM gene_info WHERE is_lm = '1')"


def slice_landmark_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every level-3 profile cut down to the landmark positions."""
    genes = data.gene_info(spark, data_dir)
    return assemble.slice_profiles(data.matrix_level3(spark, data_dir), assemble.landmark_positions(genes))


SLICE_LANDMARK_PROFILES_SQL = f"""
SELECT sample_id, list_transform(lm, lambda i: profile[i + 1]) AS profile
FROM expression_l3, (SELECT {_LM} AS lm)
"""


def select_profiles_by_metadata(spark: SparkSession, data_dir: str, pert_type: str = filters.COMPOUND_TYPE) -> DataFrame:
    """Level-3 profiles of the samples kept by the type and unit rules."""
    return assemble.select_profiles(data.matrix_level3(spark, data_dir), data.sample_info(spark, data_dir), 3, pert_type)


SELECT_PROFILES_BY_METADATA_SQL = """
SELECT sample_id, profile FROM expression_l3
WHERE sample_id IN (SELECT inst_id FROM inst_info WHERE pert_type = 'trt_cp' AND pert_dose_unit = 'um')
"""


def missing_matrix_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample metadata rows without a level-3 profile."""
    missing = assemble.missing_matrix_samples(data.sample_info(spark, data_dir), data.matrix_level3(spark, data_dir))
    return missing.select("inst_id", "cell_id", "pert_type")


MISSING_MATRIX_SAMPLES_SQL = """
SELECT inst_id, cell_id, pert_type FROM inst_info
WHERE NOT EXISTS (SELECT 1 FROM expression_l3 e WHERE e.sample_id = inst_info.inst_id)
"""


def orphan_matrix_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-3 profiles whose sample id has no metadata row."""
    return assemble.orphan_matrix_samples(data.matrix_level3(spark, data_dir), data.sample_info(spark, data_dir))


ORPHAN_MATRIX_SAMPLES_SQL = """
SELECT sample_id, CAST(len(profile) AS INTEGER) AS n_values FROM expression_l3
WHERE NOT EXISTS (SELECT 1 FROM inst_info i WHERE i.inst_id = expression_l3.sample_id)
"""


def _level3(spark: SparkSession, data_dir: str, pert_type: str, landmarks: bool) -> DataFrame:
    return assemble.build_signatures(
        data.sample_info(spark, data_dir),
        data.gene_info(spark, data_dir),
        data.matrix_level3(spark, data_dir),
        level=3,
        pert_type=pert_type,
        landmarks=landmarks,
    )


def _level5(
    spark: SparkSession,
    data_dir: str,
    pert_type: str,
    landmarks: bool,
    cell_line: str | None,
    positions: list[int] | None = None,
) -> DataFrame:
    return assemble.build_signatures(
        data.signature_info(spark, data_dir),
        data.gene_info(spark, data_dir),
        data.matrix_level5(spark, data_dir),
        level=5,
        pert_type=pert_type,
        landmarks=landmarks,
        cell_line=cell_line,
        positions=positions,
    )


def build_signatures_level3(
    spark: SparkSession,
    data_dir: str,
    pert_type: str = filters.COMPOUND_TYPE,
    landmarks: bool = True,
    out_path: str | None = None,
) -> DataFrame:
    """Assemble level-3 signatures, store them partitioned by cell line, read them back."""
    sigs = _level3(spark, data_dir, pert_type, landmarks)
    out_path = out_path or run_folder(spark, "signatures-level3")
    write_signatures(sigs, out_path, mode="errorifexists")
    return read_signatures(spark, out_path, key="sample_id").select(*LEVEL3_COLUMNS)


_LEVEL3_META = """
SELECT * FROM inst_info WHERE pert_type = 'trt_cp' AND pert_dose_unit = 'um'
"""

BUILD_SIGNATURES_LEVEL3_SQL = f"""
SELECT m.inst_id AS sample_id, m.cell_id, m.pert_id, m.pert_type, m.pert_dose, m.pert_dose_unit, m.pert_time,
       m.pert_time_unit, list_transform(lm, lambda i: e.profile[i + 1]) AS profile
FROM ({_LEVEL3_META}) m JOIN expression_l3 e ON e.sample_id = m.inst_id, (SELECT {_LM} AS lm)
"""


def build_signatures_level5(
    spark: SparkSession,
    data_dir: str,
    pert_type: str = filters.COMPOUND_TYPE,
    landmarks: bool = True,
    cell_line: str | None = None,
    out_path: str | None = None,
) -> DataFrame:
    """Assemble level-5 signatures, store them partitioned by cell line, read them back."""
    sigs = _level5(spark, data_dir, pert_type, landmarks, cell_line)
    out_path = out_path or run_folder(spark, "signatures-level5")
    write_signatures(sigs, out_path, mode="errorifexists")
    return read_signatures(spark, out_path).select(*LEVEL5_COLUMNS)


_LEVEL5_META = "SELECT * FROM sig_info WHERE pert_type = 'trt_cp' AND pert_dose_unit IS DISTINCT FROM '-666'"

BUILD_SIGNATURES_LEVEL5_SQL = f"""
SELECT m.cell_id, m.pert_id, m.pert_type, m.pert_dose, m.pert_dose_unit, m.pert_time, m.pert_time_unit,
       list_transform(lm, lambda i: e.profile[i + 1]) AS profile, m.sig_id
FROM ({_LEVEL5_META}) m JOIN expression_l5 e ON e.sample_id = m.sig_id, (SELECT {_LM} AS lm)
"""


def write_signature_dataset(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write default level-5 signatures partitioned by cell line and read them back.

    The write replaces whatever ``out_path`` held, so re-running the job
    with the same ``out_path`` leaves one copy of each signature.
    """
    sigs = _level5(spark, data_dir, filters.COMPOUND_TYPE, True, None).select(*SIGNATURE_TABLE_ORDER)
    out_path = out_path or run_folder(spark, "signature-dataset")
    write_signatures(sigs, out_path, mode="overwrite")
    return read_signatures(spark, out_path)


SIGNATURE_TABLE_ORDER = ("sig_id", *S.SIGNATURE_META, "profile")

WRITE_SIGNATURE_DATASET_SQL = f"""
SELECT m.sig_id, m.cell_id, m.pert_id, m.pert_type, m.pert_dose, m.pert_dose_unit, m.pert_time, m.pert_time_unit,
       list_transform(lm, lambda i: e.profile[i + 1]) AS profile
FROM ({_LEVEL5_META}) m JOIN expression_l5 e ON e.sample_id = m.sig_id, (SELECT {_LM} AS lm)
"""


def landmark_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landmark gene: count, mean, spread and range of level-5 compound signature values."""
    catalog = assemble.landmark_catalog(data.gene_info(spark, data_dir))
    sigs = _level5(spark, data_dir, filters.COMPOUND_TYPE, True, None, [i for i, _ in catalog])
    return stats.landmark_value_summary(sigs, catalog)


LANDMARK_VALUE_SUMMARY_SQL = f"""
WITH v AS (
  SELECT g.gene_id, g.gene_idx, CAST(e.profile[g.gene_idx + 1] AS DOUBLE) AS value
  FROM ({_LEVEL5_META}) m JOIN expression_l5 e ON e.sample_id = m.sig_id
  JOIN gene_info g ON g.is_lm = '1' AND g.gene_idx < len(e.profile))
SELECT gene_id, gene_idx, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS sd_value,
       min(value) AS min_value, max(value) AS max_value
FROM v WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY gene_id, gene_idx
"""


def signature_replicate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level-5 signature: listed replicates and how many have a level-3 profile."""
    return assemble.replicate_coverage(data.signature_info(spark, data_dir), data.matrix_level3(spark, data_dir))


SIGNATURE_REPLICATE_COVERAGE_SQL = """
WITH reps AS (SELECT sig_id, unnest(string_split(distil_id, '|')) AS rep FROM sig_info),
     ids AS (SELECT DISTINCT sample_id FROM expression_l3)
SELECT sig_id, count(rep) AS n_replicates, count(ids.sample_id) AS n_with_profile
FROM reps LEFT JOIN ids ON ids.sample_id = reps.rep GROUP BY sig_id
"""


def replicate_consensus_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level-5 signature: mean landmark profile of its level-3 replicates.

    Recomputes, from the replicate samples listed in ``distil_id``, the kind
    of consensus a level-5 signature summarises; NaN values and positions
    past a short profile's end are left out of each mean.
    """
    positions = assemble.landmark_positions(data.gene_info(spark, data_dir))
    return consensus.consensus_profiles(
        data.signature_info(spark, data_dir), data.matrix_level3(spark, data_dir), positions
    )


REPLICATE_CONSENSUS_PROFILES_SQL = """
WITH lm AS (SELECT gene_idx, row_number() OVER (ORDER BY gene_idx) AS pos FROM gene_info WHERE is_lm = '1'),
     reps AS (SELECT DISTINCT sig_id, unnest(string_split(distil_id, '|')) AS rep FROM sig_info),
     matched AS (SELECT r.sig_id, r.rep, e.profile FROM reps r JOIN expression_l3 e ON e.sample_id = r.rep
                 WHERE e.profile IS NOT NULL),
     counts AS (SELECT sig_id, count(*) AS n_replicates FROM matched GROUP BY sig_id),
     vals AS (SELECT m.sig_id, lm.pos,
                     avg(m.profile[lm.gene_idx + 1]) FILTER (WHERE m.profile[lm.gene_idx + 1] IS NOT NULL
                                                        AND NOT isnan(m.profile[lm.gene_idx + 1])) AS v
              FROM matched m, lm GROUP BY m.sig_id, lm.pos)
SELECT c.sig_id, c.n_replicates, list(v.v ORDER BY v.pos) AS profile
FROM counts c JOIN vals v ON v.sig_id = c.sig_id GROUP BY c.sig_id, c.n_replicates
"""


def compound_mean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compound: signatures and mean landmark profile over its default level-5 signatures.

    The consensus of a compound across cell lines, doses and times; NaN
    values and positions past a short profile's end are left out of each
    mean. Summed map-side, so a compound holding a large share of the
    signatures is never gathered in one task.
    """
    positions = assemble.landmark_positions(data.gene_info(spark, data_dir))
    sigs = _level5(spark, data_dir, filters.COMPOUND_TYPE, True, None, positions)
    return consensus.mean_profiles(sigs, ["pert_id"], len(positions), count_name="n_signatures")


COMPOUND_MEAN_PROFILES_SQL = f"""
WITH lm AS (SELECT gene_idx, row_number() OVER (ORDER BY gene_idx) AS pos FROM gene_info WHERE is_lm = '1'),
     s AS (SELECT m.pert_id, e.profile FROM ({_LEVEL5_META}) m JOIN expression_l5 e ON e.sample_id = m.sig_id),
     counts AS (SELECT pert_id, count(*) AS n_signatures FROM s GROUP BY pert_id),
     vals AS (SELECT s.pert_id, lm.pos,
                     avg(s.profile[lm.gene_idx + 1]) FILTER (WHERE s.profile[lm.gene_idx + 1] IS NOT NULL
                                                        AND NOT isnan(s.profile[lm.gene_idx + 1])) AS v
              FROM s, lm GROUP BY s.pert_id, lm.pos)
SELECT c.pert_id, c.n_signatures, list(v.v ORDER BY v.pos) AS profile
FROM counts c JOIN vals v ON v.pert_id IS NOT DISTINCT FROM c.pert_id GROUP BY c.pert_id, c.n_signatures
"""


def touchstone_cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell line: level-5 signatures of touchstone compounds and the share of touchstone compounds covered."""
    sigs = stats.compound_signatures(data.signature_info(spark, data_dir))
    return annotate.touchstone_cell_coverage(sigs, data.pert_info(spark, data_dir), filters.COMPOUND_TYPE)


TOUCHSTONE_CELL_COVERAGE_SQL = """
WITH ts AS (SELECT pert_id FROM pert_info GROUP BY pert_id
            HAVING arg_max({'t': is_touchstone, 'y': pert_type}, line_no).t = 1
               AND arg_max({'t': is_touchstone, 'y': pert_type}, line_no).y = 'trt_cp'),
     total AS (SELECT count(*) AS n FROM ts)
SELECT s.cell_id, count(*) AS n_signatures, count(DISTINCT s.pert_id) AS n_touchstone,
       (SELECT n FROM total) AS n_touchstone_total,
       count(DISTINCT s.pert_id) / (SELECT n FROM total) AS share
FROM sig_info s WHERE s.pert_type = 'trt_cp' AND s.pert_dose_unit IS DISTINCT FROM '-666'
  AND s.pert_id IN (SELECT pert_id FROM ts)
GROUP BY s.cell_id
"""


def cell_mean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell line: signatures and mean landmark profile over its default level-5 signatures.

    A baseline for centring signatures by cell line. A cell line holds a
    large share of the rows; the sums are combined map-side.
    """
    return _group_mean_profiles(spark, data_dir, ["cell_id"])


def condition_mean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per condition (cell line, compound, dose with its unit, time): signatures and mean landmark profile.

    Collapses the signatures that share one experimental condition into one
    profile, for dose-response and time-course views.
    """
    return _group_mean_profiles(spark, data_dir, ["cell_id", "pert_id", "pert_dose", "pert_dose_unit", "pert_time"])


def _group_mean_profiles(spark: SparkSession, data_dir: str, keys: list[str]) -> DataFrame:
    positions = assemble.landmark_positions(data.gene_info(spark, data_dir))
    sigs = _level5(spark, data_dir, filters.COMPOUND_TYPE, True, None, positions)
    return consensus.mean_profiles(sigs, keys, len(positions), count_name="n_signatures")


def _group_mean_sql(keys: list[str]) -> str:
    cols = ", ".join(keys)
    on = " AND ".join(f"v.{k} IS NOT DISTINCT FROM c.{k}" for k in keys)
    return f"""
WITH lm AS (SELECT gene_idx, row_number() OVER (ORDER BY gene_idx) AS pos FROM gene_info WHERE is_lm = '1'),
     s AS (SELECT m.*, e.profile FROM ({_LEVEL5_META}) m JOIN expression_l5 e ON e.sample_id = m.sig_id),
     counts AS (SELECT {cols}, count(*) AS n_signatures FROM s GROUP BY {cols}),
     vals AS (SELECT {", ".join("s." + k for k in keys)}, lm.pos,
                     avg(s.profile[lm.gene_idx + 1]) FILTER (WHERE s.profile[lm.gene_idx + 1] IS NOT NULL
                                                        AND NOT isnan(s.profile[lm.gene_idx + 1])) AS v
              FROM s, lm GROUP BY {", ".join("s." + k for k in keys)}, lm.pos)
SELECT {", ".join("c." + k for k in keys)}, c.n_signatures, list(v.v ORDER BY v.pos) AS profile
FROM counts c JOIN vals v ON {on} GROUP BY {", ".join("c." + k for k in keys)}, c.n_signatures
"""


CELL_MEAN_PROFILES_SQL = _group_mean_sql(["cell_id"])
CONDITION_MEAN_PROFILES_SQL = _group_mean_sql(["cell_id", "pert_id", "pert_dose", "pert_dose_unit", "pert_time"])


def plate_summary(spark: SparkSession, data_dir: str, pert_type: str = filters.COMPOUND_TYPE) -> DataFrame:
    """Per plate: samples, cell lines, compound samples and samples with a level-3 profile."""
    return stats.plate_summary(data.sample_info(spark, data_dir), data.matrix_level3(spark, data_dir), pert_type)


PLATE_SUMMARY_SQL = """
SELECT rna_plate, count(*) AS n_samples, count(DISTINCT cell_id) AS n_cells,
       count(*) FILTER (WHERE pert_type = 'trt_cp') AS n_type,
       count(*) FILTER (WHERE inst_id IN (SELECT sample_id FROM expression_l3)) AS n_with_profile
FROM inst_info GROUP BY rna_plate
"""


def level3_signature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct cells, compounds, doses, times of the default level-3 assembly."""
    return stats.signature_stats(_level3(spark, data_dir, filters.COMPOUND_TYPE, True))


LEVEL3_SIGNATURE_STATISTICS_SQL = f"""
SELECT count(*) AS n_rows,
       count(DISTINCT cell_id) + max(CASE WHEN cell_id IS NULL THEN 1 ELSE 0 END) AS n_cells,
       count(DISTINCT pert_id) + max(CASE WHEN pert_id IS NULL THEN 1 ELSE 0 END) AS n_compounds,
       count(DISTINCT pert_dose) + max(CASE WHEN pert_dose IS NULL THEN 1 ELSE 0 END) AS n_doses,
       count(DISTINCT pert_time) + max(CASE WHEN pert_time IS NULL THEN 1 ELSE 0 END) AS n_times
FROM ({_LEVEL3_META}) m WHERE m.inst_id IN (SELECT sample_id FROM expression_l3)
"""


def assembly_report(spark: SparkSession, data_dir: str, pert_type: str = filters.COMPOUND_TYPE) -> DataFrame:
    """Counts along the level-3 assembly."""
    return assemble.assembly_report(
        data.gene_info(spark, data_dir), data.sample_info(spark, data_dir), data.matrix_level3(spark, data_dir), pert_type
    )


ASSEMBLY_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM gene_info) AS n_genes,
       (SELECT count(*) FROM gene_info WHERE is_lm = '1') AS n_landmarks,
       (SELECT count(*) FROM inst_info) AS n_samples,
       (SELECT count(*) FROM inst_info WHERE pert_type = 'trt_cp') AS n_type,
       (SELECT count(*) FROM ({_LEVEL3_META})) AS n_unit_kept,
       (SELECT count(*) FROM ({_LEVEL3_META}) m WHERE m.inst_id IN (SELECT sample_id FROM expression_l3)) AS n_matched,
       (SELECT count(*) FROM expression_l3) AS n_matrix
"""


def touchstone_signature_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default level-5 signatures whose perturbation's latest line is touchstone."""
    sigs = _level5(spark, data_dir, filters.COMPOUND_TYPE, True, None)
    return annotate.touchstone_signatures(sigs, data.pert_info(spark, data_dir)).select(*SIGNATURE_TABLE_ORDER)


TOUCHSTONE_SIGNATURE_PROFILES_SQL = f"""
SELECT * FROM ({WRITE_SIGNATURE_DATASET_SQL}) s
WHERE s.pert_id IN (SELECT pert_id FROM pert_info GROUP BY pert_id
                    HAVING arg_max({{'v': is_touchstone}}, line_no).v = 1)
"""


def export_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-5 landmark values in long form: one row per profile and landmark gene."""
    return export.to_long(data.matrix_level5(spark, data_dir), data.gene_info(spark, data_dir), key="sample_id")


EXPORT_LONG_SQL = """
SELECT e.sample_id, g.gene_idx, g.gene_id, e.profile[g.gene_idx + 1] AS value
FROM expression_l5 e JOIN gene_info g ON g.is_lm = '1' AND g.gene_idx < len(e.profile)
"""


def export_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default level-5 signatures as a wide table: one column per landmark position, then
    ``cell_lines``, ``compounds``, ``doses``, ``times``."""
    positions = assemble.landmark_positions(data.gene_info(spark, data_dir))
    sigs = _level5(spark, data_dir, filters.COMPOUND_TYPE, True, None, positions)
    return export.to_wide(sigs, len(positions))


def _annotated(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotate.annotate_signatures(
        data.signature_info(spark, data_dir), data.pert_info(spark, data_dir), data.drug_info(spark, data_dir)
    )


def annotate_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every signature with its touchstone flag and drug phase, mechanism and target arrays."""
    return _annotated(spark, data_dir)


ANNOTATE_SIGNATURES_SQL = """
WITH latest AS (
  SELECT pert_id, arg_max({'t': is_touchstone, 'n': pert_iname}, line_no) AS p FROM pert_info GROUP BY pert_id),
drugs AS (
  SELECT pert_iname, list(clinical_phase ORDER BY line_no) AS clinical_phase, list(moa ORDER BY line_no) AS moa,
         list(target ORDER BY line_no) AS target
  FROM drug_info WHERE pert_iname IS NOT NULL GROUP BY pert_iname)
SELECT s.sig_id, s.cell_id, s.pert_id, s.pert_type, s.pert_dose, s.pert_dose_unit, s.pert_time, s.pert_time_unit,
       l.p.t AS touchstone, coalesce(d.clinical_phase, []) AS clinical_phase, coalesce(d.moa, []) AS moa,
       coalesce(d.target, []) AS target
FROM sig_info s LEFT JOIN latest l ON l.pert_id = s.pert_id LEFT JOIN drugs d ON d.pert_iname = l.p.n
"""


def filter_touchstone_signatures(spark: SparkSession, data_dir: str, flags: Sequence = (1,)) -> DataFrame:
    """Annotated signatures whose touchstone flag is in ``flags``."""
    return annotate.filter_touchstone_flags(_annotated(spark, data_dir), flags)


FILTER_TOUCHSTONE_SIGNATURES_SQL = f"SELECT * FROM ({ANNOTATE_SIGNATURES_SQL}) WHERE touchstone IN (1)"

# Mechanism terms used by the default token filter.
DEFAULT_MOA_TOKENS = ("kinase inhibitor", "receptor antagonist")


def filter_annotation_tokens(
    spark: SparkSession, data_dir: str, field: str = "moa", values: Sequence[str] = DEFAULT_MOA_TOKENS
) -> DataFrame:
    """Annotated signatures whose first ``field`` entry has a token in ``values``."""
    return annotate.filter_annotation_tokens(_annotated(spark, data_dir), field, values)


FILTER_ANNOTATION_TOKENS_SQL = f"""
SELECT * FROM ({ANNOTATE_SIGNATURES_SQL})
WHERE coalesce(list_has_any(string_split(moa[1], '|'), ['kinase inhibitor', 'receptor antagonist']), false)
"""


def moa_signature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signatures and compounds per mechanism token of the first drug entry."""
    return annotate.moa_signature_counts(_annotated(spark, data_dir))


MOA_SIGNATURE_COUNTS_SQL = f"""
SELECT moa_token, count(*) AS n_signatures, count(DISTINCT pert_id) AS n_compounds FROM (
  SELECT DISTINCT sig_id, pert_id, unnest(string_split(moa[1], '|')) AS moa_token
  FROM ({ANNOTATE_SIGNATURES_SQL}) WHERE moa[1] IS NOT NULL)
GROUP BY moa_token
"""


def augment_sig_dose_time(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse the text dose and time of the older release; store parsed and quarantined rows.

    Both go to one table partitioned by ``parse_ok`` in a single pass; the
    parsed rows are read back and returned, the quarantine holds the rest
    with the failing column.
    """
    text = data.signature_info_text(spark, data_dir)
    out_path = out_path or run_folder(spark, "augment-dose-time")
    write_split(dose_time.parse_dose_time(text), out_path, "parse_ok")
    return read_parsed_table(spark, out_path, text.columns)[0]


PARSED_TABLE = T.StructType(
    [*S.SIGNATURE_INFO_TEXT.fields]
    + [
        T.StructField("pert_dose", S.DBL, True),
        T.StructField("pert_dose_unit", S.STR, True),
        T.StructField("pert_time", S.DBL, True),
        T.StructField("pert_time_unit", S.STR, True),
        T.StructField("failed_column", S.STR, True),
        T.StructField("parse_ok", T.BooleanType(), True),
    ]
)


def read_parsed_table(spark: SparkSession, path: str, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` of a table written partitioned by ``parse_ok``."""
    table = spark.read.schema(PARSED_TABLE).option("basePath", path).parquet(path)
    rows = table.filter(F.col("parse_ok")).select(*columns, *dose_time.PARSED)
    quarantine = table.filter(~F.col("parse_ok")).select(*columns, "failed_column")
    return rows, quarantine


def text_release_dose_range(spark: SparkSession, data_dir: str, dose_min: float = 0, dose_max: float = 5) -> DataFrame:
    """Parsed older-release signatures with ``dose_min < pert_dose < dose_max``."""
    rows = dose_time.dose_range_text_release(data.signature_info_text(spark, data_dir), dose_min, dose_max)
    return rows.select("sig_id", "cell_id", "pert_id", "pert_dose", "pert_dose_unit")
