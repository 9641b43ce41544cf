"""Fixed schemas of the perturbation tables and the column roles operators use.

Every reader applies one of these ``StructType`` objects instead of inferring
types, so that text columns stay text (the sentinel ``'-666'`` is a value, not a
number) and a changed file fails loudly rather than silently re-typing a column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Missing-value sentinel of the source files; it is a real value, never null.
SENTINEL = "-666"
SENTINEL_NUM = -666.0

STR = T.StringType()
DBL = T.DoubleType()
INT = T.IntegerType()
LONG = T.LongType()
PROFILE = T.ArrayType(T.FloatType(), containsNull=True)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SAMPLE_INFO = _struct(
    ("inst_id", STR),
    ("rna_plate", STR),
    ("cell_id", STR),
    ("pert_id", STR),
    ("pert_iname", STR),
    ("pert_type", STR),
    ("pert_dose", DBL),
    ("pert_dose_unit", STR),
    ("pert_time", DBL),
    ("pert_time_unit", STR),
    ("line_no", LONG),
)

SIGNATURE_INFO = _struct(
    ("sig_id", STR),
    ("pert_id", STR),
    ("pert_iname", STR),
    ("pert_type", STR),
    ("cell_id", STR),
    ("pert_dose", DBL),
    ("pert_dose_unit", STR),
    ("pert_time", DBL),
    ("pert_time_unit", STR),
    ("distil_id", STR),
    ("line_no", LONG),
)

# Older signature release: dose and time are text such as "10 um" and "24 h".
SIGNATURE_INFO_TEXT = _struct(
    ("sig_id", STR),
    ("pert_id", STR),
    ("pert_iname", STR),
    ("pert_type", STR),
    ("cell_id", STR),
    ("pert_idose", STR),
    ("pert_itime", STR),
)

GENE_INFO = _struct(
    ("gene_id", STR),
    ("gene_symbol", STR),
    ("gene_title", STR),
    ("is_lm", STR),
    ("gene_idx", INT),
)

PERT_INFO = _struct(
    ("pert_id", STR),
    ("pert_iname", STR),
    ("pert_type", STR),
    ("is_touchstone", INT),
    ("canonical_smiles", STR),
    ("line_no", LONG),
)

DRUG_INFO = _struct(
    ("pert_iname", STR),
    ("clinical_phase", STR),
    ("moa", STR),
    ("target", STR),
    ("disease_area", STR),
    ("indication", STR),
    ("line_no", LONG),
)

SOURCE_LINES = _struct(("line_id", LONG), ("file", STR), ("line", STR))

MATRIX = _struct(("sample_id", STR), ("profile", PROFILE))

# Columns of a signature row: metadata plus the expression vector.
SIGNATURE_META = (
    "cell_id",
    "pert_id",
    "pert_type",
    "pert_dose",
    "pert_dose_unit",
    "pert_time",
    "pert_time_unit",
)

# Annotation arrays added by ``annotate_signatures``.
ANNOTATION_FIELDS = ("clinical_phase", "moa", "target")


@dataclass(frozen=True)
class Roles:
    """Binds the four roles of a signature to column names.

    Operators take a role name (``'cell'``, ``'compound'``, ``'dose'``,
    ``'time'``) or a plain column name; a ``Roles`` object maps between them so
    the same operator runs on any table that carries these roles.
    """

    cell: str = "cell_id"
    compound: str = "pert_id"
    dose: str = "pert_dose"
    time: str = "pert_time"
    order: str = "line_no"

    def column(self, role: str) -> str:
        names = {"cell": self.cell, "compound": self.compound, "dose": self.dose, "time": self.time}
        return names.get(role, role)


DEFAULT_ROLES = Roles()
ROLE_NAMES = ("cell", "compound", "dose", "time")
