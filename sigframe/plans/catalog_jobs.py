"""Jobs over the sample table and the perturbation, gene and drug catalogs.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame; the ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.operators import filters, identities, lookup, stats
from sigframe.plans import data
from sigframe.session import run_folder
from sigframe.sources.sinks import write_table

SAMPLE_COLUMNS = (
    "inst_id",
    "cell_id",
    "pert_id",
    "pert_type",
    "pert_dose",
    "pert_dose_unit",
    "pert_time",
    "pert_time_unit",
)


def filter_pert_type(spark: SparkSession, data_dir: str, pert_type: str = filters.COMPOUND_TYPE) -> DataFrame:
    """Samples of one perturbation type; fails if the type does not occur."""
    return filters.filter_pert_type(data.sample_info(spark, data_dir), pert_type).select(*SAMPLE_COLUMNS)


FILTER_PERT_TYPE_SQL = f"SELECT {', '.join(SAMPLE_COLUMNS)} FROM inst_info WHERE pert_type = 'trt_cp'"


def filter_dose_unit_level3(spark: SparkSession, data_dir: str, pert_type: str = filters.COMPOUND_TYPE) -> DataFrame:
    """Samples of one type after the level-3 unit rule (compounds keep exactly ``'um'``)."""
    return filters.filter_dose_unit(data.sample_info(spark, data_dir), 3, pert_type).select(
        "inst_id", "pert_type", "pert_dose", "pert_dose_unit"
    )


FILTER_DOSE_UNIT_LEVEL3_SQL = """
SELECT inst_id, pert_type, pert_dose, pert_dose_unit FROM inst_info
WHERE pert_type = 'trt_cp' AND pert_dose_unit = 'um'
"""


def distinct_pert_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct perturbation types of the sample table."""
    return stats.distinct_values(data.sample_info(spark, data_dir), "pert_type")


DISTINCT_PERT_TYPES_SQL = "SELECT DISTINCT pert_type FROM inst_info"


def dose_unit_counts(spark: SparkSession, data_dir: str, pert_type: str = filters.COMPOUND_TYPE) -> DataFrame:
    """Samples per exact dose unit within one type."""
    return stats.dose_unit_counts(data.sample_info(spark, data_dir), pert_type).select(
        "pert_dose_unit", F.col("n_rows").cast("long")
    )


DOSE_UNIT_COUNTS_SQL = """
SELECT pert_dose_unit, count(*) AS n_rows FROM inst_info WHERE pert_type = 'trt_cp' GROUP BY pert_dose_unit
"""

# Text columns of the sample table, in table order.
SAMPLE_TEXT_COLUMNS = (
    "inst_id",
    "rna_plate",
    "cell_id",
    "pert_id",
    "pert_iname",
    "pert_type",
    "pert_dose_unit",
    "pert_time_unit",
)


def sentinel_profile(spark: SparkSession, data_dir: str, pert_type: str = filters.COMPOUND_TYPE) -> DataFrame:
    """Count of the text sentinel ``'-666'`` per text column among samples of one type."""
    samples = data.sample_info(spark, data_dir).filter(F.col("pert_type") == F.lit(pert_type))
    return stats.sentinel_profile(samples, SAMPLE_TEXT_COLUMNS)


SENTINEL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = '-666') AS n_sentinel "
    f"FROM inst_info WHERE pert_type = 'trt_cp'"
    for c in SAMPLE_TEXT_COLUMNS
)


def pert_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per perturbation type: rows, compounds, cell lines, unit sentinels and nulls."""
    return stats.pert_type_summary(data.sample_info(spark, data_dir))


PERT_TYPE_SUMMARY_SQL = """
SELECT pert_type, count(*) AS n_rows, count(DISTINCT pert_id) AS n_perts, count(DISTINCT cell_id) AS n_cells,
       count(*) FILTER (WHERE pert_dose_unit = '-666') AS n_unit_sentinel,
       count(*) FILTER (WHERE pert_dose_unit IS NULL) AS n_unit_null
FROM inst_info GROUP BY pert_type
"""


def landmark_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landmark genes (``is_lm`` exactly ``'1'``) and their profile positions."""
    return filters.landmark_genes(data.gene_info(spark, data_dir)).select("gene_id", "gene_idx")


LANDMARK_GENES_SQL = "SELECT gene_id, gene_idx FROM gene_info WHERE is_lm = '1'"


def touchstone_perturbations(spark: SparkSession, data_dir: str, pert_type: str = filters.COMPOUND_TYPE) -> DataFrame:
    """Perturbation lines of one type whose touchstone flag is 1."""
    perts = data.pert_info(spark, data_dir)
    kept = filters.filter_touchstone(perts, pert_type)
    flag = F.col("is_touchstone") if "is_touchstone" in perts.columns else F.lit(None).cast("int")
    return kept.select("line_no", "pert_id", "pert_iname", "pert_type", flag.alias("is_touchstone"))


TOUCHSTONE_PERTURBATIONS_SQL = """
SELECT line_no, pert_id, pert_iname, pert_type, is_touchstone FROM pert_info
WHERE pert_type = 'trt_cp' AND is_touchstone = 1
"""


def pert_statistics(spark: SparkSession, data_dir: str, pert_type: str = filters.COMPOUND_TYPE) -> DataFrame:
    """Rows and touchstone sums of the perturbation table, overall and within one type."""
    return stats.pert_stats(data.pert_info(spark, data_dir), pert_type)


PERT_STATISTICS_SQL = """
SELECT count(*) AS n_rows, coalesce(sum(is_touchstone), 0) AS n_touchstone,
       count(*) FILTER (WHERE pert_type = 'trt_cp') AS n_rows_type,
       coalesce(sum(is_touchstone) FILTER (WHERE pert_type = 'trt_cp'), 0) AS n_touchstone_type
FROM pert_info
"""


def duplicate_pert_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perturbation names on two or more lines."""
    return stats.duplicate_names(data.pert_info(spark, data_dir))


DUPLICATE_PERT_NAMES_SQL = """
SELECT pert_iname, count(*) AS n_rows FROM pert_info WHERE pert_iname IS NOT NULL
GROUP BY pert_iname HAVING count(*) > 1
"""


def touchstone_by_pert_id(spark: SparkSession, data_dir: str, pert_type: str = filters.COMPOUND_TYPE) -> DataFrame:
    """Touchstone flag per id within one type; the last line wins."""
    return lookup.touchstone_by(data.pert_info(spark, data_dir), "pert_id", pert_type)


TOUCHSTONE_BY_PERT_ID_SQL = """
SELECT pert_id, arg_max({'v': is_touchstone}, line_no).v AS is_touchstone FROM pert_info
WHERE pert_type = 'trt_cp' GROUP BY pert_id
"""


def touchstone_by_pert_name(spark: SparkSession, data_dir: str, pert_type: str = filters.COMPOUND_TYPE) -> DataFrame:
    """Touchstone flag per name within one type; the last line wins."""
    return lookup.touchstone_by(data.pert_info(spark, data_dir), "pert_iname", pert_type)


TOUCHSTONE_BY_PERT_NAME_SQL = """
SELECT pert_iname, arg_max({'v': is_touchstone}, line_no).v AS is_touchstone FROM pert_info
WHERE pert_type = 'trt_cp' AND pert_iname IS NOT NULL GROUP BY pert_iname
"""


def pert_id_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perturbation id to name over all types; the last line wins."""
    return lookup.id_name_map(data.pert_info(spark, data_dir))


PERT_ID_NAME_MAP_SQL = "SELECT pert_id, arg_max({'v': pert_iname}, line_no).v AS pert_iname FROM pert_info GROUP BY pert_id"


def current_pert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per perturbation id, every column from its latest line."""
    return lookup.current_catalog(data.pert_info(spark, data_dir))


CURRENT_PERT_CATALOG_SQL = """
SELECT pert_id, s.pert_iname, s.pert_type, s.is_touchstone, s.canonical_smiles, s.line_no FROM (
  SELECT pert_id, arg_max({'pert_iname': pert_iname, 'pert_type': pert_type, 'is_touchstone': is_touchstone,
                           'canonical_smiles': canonical_smiles, 'line_no': line_no}, line_no) AS s
  FROM pert_info GROUP BY pert_id)
"""


_DRUG_COLUMNS = "pert_iname, clinical_phase, moa, target, disease_area, indication, line_no"

_TOUCHSTONE_NAMES = "(SELECT pert_iname FROM pert_info WHERE pert_type = 'trt_cp' AND is_touchstone = 1)"


def drugs_for_perturbations(
    spark: SparkSession, data_dir: str, pert_type: str = filters.COMPOUND_TYPE, out_path: str | None = None
) -> DataFrame:
    """Drug rows named like a touchstone perturbation of one type.

    The distinct matched names are stored as a table in the folder ``<out_path>-names``.
    """
    rows, names = lookup.drugs_for_perts(data.drug_info(spark, data_dir), data.pert_info(spark, data_dir), pert_type)
    write_table(names, f"{out_path or run_folder(spark, 'drugs-for-perturbations')}-names")
    return rows


DRUGS_FOR_PERTURBATIONS_SQL = f"""
SELECT {_DRUG_COLUMNS} FROM drug_info d
WHERE EXISTS (SELECT 1 FROM {_TOUCHSTONE_NAMES} p WHERE p.pert_iname IS NOT DISTINCT FROM d.pert_iname)
"""


def matched_drug_names(spark: SparkSession, data_dir: str, pert_type: str = filters.COMPOUND_TYPE) -> DataFrame:
    """Distinct names linking touchstone perturbations of one type to drug rows."""
    return lookup.matched_drug_names(data.drug_info(spark, data_dir), data.pert_info(spark, data_dir), pert_type)


MATCHED_DRUG_NAMES_SQL = f"""
SELECT pert_iname, count(*) AS n_drug_rows FROM ({DRUGS_FOR_PERTURBATIONS_SQL}) GROUP BY pert_iname
"""


def drug_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug rows, distinct mechanisms and distinct target tokens."""
    return stats.drug_stats(data.drug_info(spark, data_dir))


DRUG_STATISTICS_SQL = """
SELECT (SELECT count(*) FROM drug_info) AS n_drugs,
       (SELECT count(DISTINCT CASE WHEN moa IS NULL OR moa IN ('', 'NA') THEN NULL ELSE moa END)
             + max(CASE WHEN moa IS NULL OR moa IN ('', 'NA') THEN 1 ELSE 0 END) FROM drug_info) AS n_moa,
       (SELECT count(DISTINCT t) FROM (
          SELECT unnest(CASE WHEN target IS NULL OR target IN ('', 'NA') THEN ['nan']
                             ELSE string_split(target, '|') END) AS t FROM drug_info)) AS n_targets
"""


def drug_target_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct target tokens with the number of drug rows naming each."""
    return stats.drug_target_tokens(data.drug_info(spark, data_dir))


DRUG_TARGET_TOKENS_SQL = """
SELECT token, count(*) AS n_rows FROM (
  SELECT DISTINCT line_no, unnest(CASE WHEN target IS NULL OR target IN ('', 'NA') THEN ['nan']
                                       ELSE string_split(target, '|') END) AS token FROM drug_info)
GROUP BY token
"""


def clinical_phase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug rows per clinical phase (missing values form one null group)."""
    return stats.clinical_phase_counts(data.drug_info(spark, data_dir))


CLINICAL_PHASE_COUNTS_SQL = """
SELECT CASE WHEN clinical_phase IN ('', 'NA') THEN NULL ELSE clinical_phase END AS clinical_phase, count(*) AS n_rows
FROM drug_info GROUP BY 1
"""


def compound_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every compound id the smallest id of the same compound, and the signatures of all its ids."""
    return identities.compound_identities(data.pert_info(spark, data_dir), data.signature_info(spark, data_dir))


COMPOUND_IDENTITIES_SQL = r"""
WITH RECURSIVE p AS (SELECT *, lower(regexp_replace(pert_iname, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS name
                     FROM pert_info WHERE pert_type = 'trt_cp'),
marks AS (SELECT pert_id, 'n' || name AS mark FROM p WHERE name NOT IN ('', '-666')
          UNION SELECT pert_id, 's' || canonical_smiles FROM p
          WHERE regexp_matches(canonical_smiles, '[^\s\p{Z}]') AND canonical_smiles <> '-666'),
links AS (SELECT DISTINCT a.pert_id AS a, b.pert_id AS b FROM marks a JOIN marks b USING (mark)),
reached AS (SELECT pert_id AS a, pert_id AS b FROM p UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
n AS (SELECT pert_id, count(*) AS n FROM sig_info GROUP BY pert_id)
SELECT a AS pert_id, min(b) AS compound_id, count(*) AS n_ids, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_signatures
FROM reached LEFT JOIN n ON n.pert_id = b GROUP BY a
"""
