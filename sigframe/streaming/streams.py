"""Structured Streaming versions of the filter, assembly, parsing and summary jobs.

Arriving metadata files are read with a fixed schema. Row-wise jobs (filter,
assembly, dose/time parsing) write to Spark's Parquet file sink, which commits
each micro-batch once through its own log, so a stop and restart from the
same checkpoint neither loses nor repeats rows. Running counts keep their
state in a streaming aggregate (state store in the checkpoint) and write each
micro-batch's updated groups into a partition named after the batch id; a
replayed batch overwrites only its own partition, so the table of updates is
idempotent. The current counts are the largest count seen per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigframe.operators.assemble import landmark_positions
from sigframe.operators.dose_time import PARSED, parse_dose_time
from sigframe.operators.filters import COMPOUND_TYPE, dose_unit_rule, filter_signatures
from sigframe import schema as S
from sigframe.functions.profiles import take_positions
from sigframe.schema import DEFAULT_ROLES, SIGNATURE_META, Roles
from sigframe.sources.sinks import BLANK_CELL, STATE, with_state


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder, or a one-file glob for a single file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving at ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def run_available(writer) -> None:
    """Process everything available now, then stop (a batch-like run of a stream)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def append_files(df: DataFrame, out_path: str, checkpoint: str, partition_by: str | None = None) -> None:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    run_available(writer.option("path", out_path))


def stream_filter_signatures(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    cells: Sequence | None = None,
    compounds: Sequence | None = None,
    doses: Sequence | None = None,
    times: Sequence | None = None,
    roles: Roles = DEFAULT_ROLES,
) -> None:
    """Filter arriving signature metadata by the chain's lists into an append-only table."""
    append_files(filter_signatures(stream, cells, compounds, doses, times, roles), out_path, checkpoint)


def stream_build_signatures(
    stream: DataFrame,
    matrix: DataFrame,
    genes: DataFrame,
    out_path: str,
    checkpoint: str,
    pert_type: str = COMPOUND_TYPE,
    landmarks: bool = True,
) -> None:
    """Level-3 assembly of arriving sample metadata against the stored matrix.

    A stream-static inner join on the sample id; the landmark slice is taken
    on the static side before the join. Output is appended to a table
    partitioned by ``cell_id``.
    """
    kept = stream.filter((F.col("pert_type") == F.lit(pert_type)) & dose_unit_rule(3, pert_type)).select(
        "inst_id", *SIGNATURE_META
    )
    mat = matrix.select("sample_id", "profile")
    if landmarks:
        mat = mat.withColumn("profile", take_positions("profile", landmark_positions(genes)))
    joined = kept.join(mat, kept["inst_id"] == mat["sample_id"], "inner").select(
        F.col("inst_id").alias("sample_id"), *SIGNATURE_META, "profile"
    )
    append_files(with_state(joined), out_path, checkpoint, partition_by="cell_id")


def plate_of(sample_id: str | Column) -> Column:
    """Plate of a sample id ``<plate>:<well>``: the text before the first ``':'``."""
    col = F.col(sample_id) if isinstance(sample_id, str) else sample_id
    return F.substring_index(col, ":", 1)


# Hash buckets of plates in a stored matrix. The number of partition folders
# stays bounded whatever the number of plates, and a micro-batch carrying a
# few plates reads a few buckets (about that share of the matrix).
PLATE_BUCKETS = 1024


def plate_bucket(sample_id: str | Column, n_buckets: int) -> Column:
    """Bucket of a sample's plate: ``pmod(xxhash64(plate), n_buckets)``."""
    return F.pmod(F.xxhash64(plate_of(sample_id)), F.lit(n_buckets)).cast("int")


PLATE_MATRIX = T.StructType(
    [*S.MATRIX.fields, T.StructField("plate_buckets", T.IntegerType(), True), T.StructField("plate_bucket", T.IntegerType(), True)]
)


def write_matrix_by_plate(matrix: DataFrame, path: str, mode: str = "errorifexists", n_buckets: int = PLATE_BUCKETS) -> None:
    """Store an expression matrix partitioned by plate bucket, for plate-pruned lookups.

    Every row also carries ``plate_buckets`` (the bucket count, constant, so
    the layout describes itself to its readers). Rows are rebalanced by
    bucket before the write, so each folder gets a few files and a large
    bucket is split across tasks.
    """
    if n_buckets < 1:
        raise ValueError("n_buckets must be at least 1")
    (
        matrix.select("sample_id", "profile")
        .withColumn("plate_buckets", F.lit(n_buckets).cast("int"))
        .withColumn("plate_bucket", plate_bucket("sample_id", n_buckets))
        .hint("rebalance", "plate_bucket")
        .write.mode(mode)
        .partitionBy("plate_bucket")
        .parquet(path)
    )


def read_matrix_by_plate(spark: SparkSession, path: str) -> tuple[DataFrame, int | None]:
    """``(matrix, n_buckets)`` of a matrix stored by ``write_matrix_by_plate``; no count when empty."""
    stored = spark.read.schema(PLATE_MATRIX).option("basePath", path).parquet(path)
    first = stored.select("plate_buckets").limit(1).collect()
    return stored, (first[0][0] if first else None)


def matrix_for_samples(stored: DataFrame, n_buckets: int, sample_ids: DataFrame, column: str = "inst_id") -> DataFrame:
    """Rows of the stored matrix in the plate buckets of ``sample_ids``; a partition-pruned read.

    The bucket list has at most ``n_buckets`` values, so it is collected and
    applied as a literal partition filter.
    """
    buckets = [r[0] for r in sample_ids.select(plate_bucket(column, n_buckets)).distinct().collect()]
    return stored.filter(F.col("plate_bucket").isin(buckets)).select("sample_id", "profile")


def stream_build_signatures_by_plate(
    stream: DataFrame,
    matrix_path: str,
    genes: DataFrame,
    out_path: str,
    checkpoint: str,
    pert_type: str = COMPOUND_TYPE,
    landmarks: bool = True,
) -> None:
    """Level-3 assembly of arriving samples against a matrix stored by plate bucket.

    Each micro-batch lists the plate buckets of its kept samples and reads
    only those folders of the matrix, so the matrix is never scanned whole
    while batches carry a few plates each. Output is written under
    ``cell_id`` and then batch-id partitions with dynamic overwrite: a batch
    replayed after a restart replaces exactly its own files, so rows are
    neither lost nor repeated.
    """
    spark = stream.sparkSession
    positions = landmark_positions(genes) if landmarks else None
    _, n_buckets = read_matrix_by_plate(spark, matrix_path)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if n_buckets is None:
            return
        # The kept rows are used twice (bucket list, join): keep them for the batch.
        kept = batch.filter((F.col("pert_type") == F.lit(pert_type)) & dose_unit_rule(3, pert_type)).select(
            "inst_id", *SIGNATURE_META
        ).persist()
        # Listed again for every batch, so plates stored since the start are seen.
        stored = spark.read.schema(PLATE_MATRIX).option("basePath", matrix_path).parquet(matrix_path)
        mat = matrix_for_samples(stored, n_buckets, kept)
        if positions is not None:
            mat = mat.withColumn("profile", take_positions("profile", positions))
        joined = kept.join(mat, kept["inst_id"] == mat["sample_id"], "inner").select(
            F.col("inst_id").alias("sample_id"), *SIGNATURE_META, "profile", F.lit(batch_id).alias("batch_id")
        )
        (
            with_state(joined).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("cell_id", "batch_id")
            .parquet(out_path)
        )
        kept.unpersist()

    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch))


# Rows written by ``stream_build_signatures_by_plate``.
PLATE_SIGNATURES = T.StructType(
    [T.StructField("sample_id", S.STR, True)]
    + [f for f in S.SAMPLE_INFO.fields if f.name in SIGNATURE_META]
    + [
        T.StructField("profile", S.PROFILE, True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField(STATE, T.IntegerType(), True),
    ]
)


def read_plate_signatures(spark: SparkSession, out_path: str) -> DataFrame:
    """Signature rows written by ``stream_build_signatures_by_plate`` (batch id dropped)."""
    table = spark.read.schema(PLATE_SIGNATURES).option("basePath", out_path).parquet(out_path)
    cell = F.when(F.col(STATE) == BLANK_CELL, F.lit("")).otherwise(F.col("cell_id"))
    return table.withColumn("cell_id", cell).select("sample_id", *SIGNATURE_META, "profile")


def stream_parse_dose_time(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Parse arriving text-release rows; parsed and quarantined rows share one sink.

    The sink is partitioned by ``parse_ok``, so both outputs commit together
    in each micro-batch.
    """
    append_files(parse_dose_time(stream), out_path, checkpoint, partition_by="parse_ok")


def _write_updates(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out_path)
        )

    return write


def stream_running_counts(stream: DataFrame, keys: Sequence[str], out_path: str, checkpoint: str) -> None:
    """Running row counts per key tuple (null is its own group), kept across restarts."""
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_updates(out_path))
    )
    run_available(writer)


def current_counts(spark: SparkSession, out_path: str, keys: Sequence[str], key_type: T.DataType = S.STR) -> DataFrame:
    """Current counts from a table of updates: the largest count per key tuple.

    ``key_type`` is the type of the key columns. Without any updates, as after
    an empty input, there are no rows.
    """
    schema = T.StructType([T.StructField(k, key_type) for k in keys] + [T.StructField("n_rows", T.LongType())])
    updates = spark.read.schema(schema).parquet(out_path)
    return updates.groupBy(*keys).agg(F.max("n_rows").cast("long").alias("n_rows"))


def role_keys(stream: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """One ``(role, value)`` row per role of each row, plus one ``('rows', null)`` row.

    Numbers become the text of the double with -0.0 folded into 0.0, so that
    text keys group exactly as the numbers do; all NaN share the text ``NaN``.
    """

    def text(column: str) -> Column:
        c = F.col(column)
        dtype = stream.schema[column].dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            c = F.when(c == F.lit(0.0), F.lit(0.0)).otherwise(c)
        return c.cast("string")

    pairs = [
        F.struct(F.lit("rows").alias("role"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("cell").alias("role"), text(roles.cell).alias("value")),
        F.struct(F.lit("compound").alias("role"), text(roles.compound).alias("value")),
        F.struct(F.lit("dose").alias("role"), text(roles.dose).alias("value")),
        F.struct(F.lit("time").alias("role"), text(roles.time).alias("value")),
    ]
    return stream.select(F.inline(F.array(*pairs)))


def stream_signature_stats(stream: DataFrame, out_path: str, checkpoint: str, roles: Roles = DEFAULT_ROLES) -> None:
    """Running size and diversity of arriving signature metadata (state: counts per role value)."""
    stream_running_counts(role_keys(stream, roles), ["role", "value"], out_path, checkpoint)


def signature_stats_from_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The one-row summary from the running counts table of ``stream_signature_stats``."""
    counts = current_counts(spark, out_path, ["role", "value"])
    role = F.col("role")
    return counts.agg(
        F.coalesce(F.sum(F.when(role == "rows", F.col("n_rows"))), F.lit(0)).cast("long").alias("n_rows"),
        F.count_if(role == "cell").cast("long").alias("n_cells"),
        F.count_if(role == "compound").cast("long").alias("n_compounds"),
        F.count_if(role == "dose").cast("long").alias("n_doses"),
        F.count_if(role == "time").cast("long").alias("n_times"),
    )
