"""Export of profiles in long and wide form.

Long form: one row per (signature, landmark gene). The landmark positions and
gene ids come from the gene catalog as literal arrays; each row zips them with
its sliced profile and explodes, so there is no join and no shuffle.

Wide form: one numbered column per gene position. Up to ``MAX_SELECT_COLUMNS``
columns a plain projection of ``get(profile, i)`` stays inside whole-stage
code generation; beyond that the projection's code becomes too large to
compile well, and an Arrow batch function builds the columns with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigframe.operators.assemble import landmark_catalog

MAX_SELECT_COLUMNS = 1000

# Scalar columns of the wide form, after the gene columns.
WIDE_META = (("cell_lines", "cell_id"), ("compounds", "pert_id"), ("doses", "pert_dose"), ("times", "pert_time"))


def to_long(sigs: DataFrame, genes: DataFrame, key: str = "sig_id") -> DataFrame:
    """``(key, gene_idx, gene_id, value)`` for every landmark position inside each profile."""
    catalog = landmark_catalog(genes)
    idx = F.array(*[F.lit(i) for i, _ in catalog]) if catalog else F.array().cast("array<int>")
    ids = F.array(*[F.lit(g) for _, g in catalog]) if catalog else F.array().cast("array<string>")
    entries = F.filter(
        F.arrays_zip(idx.alias("gene_idx"), ids.alias("gene_id")), lambda e: e["gene_idx"] < F.size("profile")
    )
    exploded = sigs.select(key, "profile", F.explode(entries).alias("_e"))
    return exploded.select(
        key,
        F.col("_e.gene_idx").cast("int").alias("gene_idx"),
        F.col("_e.gene_id").alias("gene_id"),
        F.get(F.col("profile"), F.col("_e.gene_idx")).cast("float").alias("value"),
    )


def wide_schema(n_genes: int) -> T.StructType:
    fields = [T.StructField(str(i), T.FloatType(), True) for i in range(n_genes)]
    fields += [
        T.StructField("cell_lines", T.StringType(), True),
        T.StructField("compounds", T.StringType(), True),
        T.StructField("doses", T.DoubleType(), True),
        T.StructField("times", T.DoubleType(), True),
    ]
    return T.StructType(fields)


def to_wide(sigs: DataFrame, n_genes: int) -> DataFrame:
    """Columns ``0 .. n_genes-1`` (profile values, null past the end of a short
    profile), then ``cell_lines``, ``compounds``, ``doses``, ``times``.

    Type and units are dropped, as in the tabular export of the original tool.
    """
    if n_genes <= MAX_SELECT_COLUMNS:
        genes = [F.get(F.col("profile"), i).alias(str(i)) for i in range(n_genes)]
        meta = [F.col(src).alias(dst) for dst, src in WIDE_META]
        return sigs.select(*genes, *meta)
    schema = wide_schema(n_genes)
    source = sigs.select("profile", *[F.col(src).alias(dst) for dst, src in WIDE_META])
    return source.mapInArrow(_widen(n_genes, schema), schema)


# Values per dense block built by the Arrow batch function (32 MB of floats),
# so memory per task stays bounded whatever the Arrow batch size.
MAX_BLOCK_VALUES = 8_000_000


def _widen(n_genes: int, schema: T.StructType):
    """Arrow batch function: list column 0 to ``n_genes`` float columns, vectorised per block of rows."""
    rows_per_block = max(1, MAX_BLOCK_VALUES // max(n_genes, 1))

    def block(batch: pa.RecordBatch) -> pa.RecordBatch:
        profiles = batch.column(0)
        rows = len(batch)
        lengths = pc.fill_null(pc.list_value_length(profiles), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = profiles.flatten()
        values = pc.fill_null(flat, np.nan).to_numpy(zero_copy_only=False).astype(np.float32)
        valid = flat.is_valid().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(rows), lengths)
        pos = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        keep = pos < n_genes
        dense = np.zeros((rows, n_genes), dtype=np.float32)
        missing = np.ones((rows, n_genes), dtype=bool)
        dense[row[keep], pos[keep]] = values[keep]
        missing[row[keep], pos[keep]] = ~valid[keep]
        cols = [pa.array(dense[:, i], mask=missing[:, i], type=pa.float32()) for i in range(n_genes)]
        cols += [batch.column(i) for i in range(1, batch.num_columns)]
        return pa.RecordBatch.from_arrays(cols, names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_block):
                yield block(batch.slice(start, rows_per_block))

    return run
