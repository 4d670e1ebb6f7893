"""Read waves stored as wide Parquet tables, with one row per respondent and one schema per wave.

Each wave is a folder named ``ROOT/ID`` or, with the id percent-encoded, ``ROOT/archive_id=ID``. Labels are
stored in Spark column metadata: ``label`` is the question text and ``value_labels`` maps codes to their text.
Responses are loaded with Spark's native reader, so any storage the cluster can read is supported.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from operator import methodcaller

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavepool.functions.codes import canonical_code
from wavepool.functions.quoting import quoted_name, quoted_text
from wavepool.keys import VARIABLE_KEY, WAVE_KEY
from wavepool.operators.joins import Lookup
from wavepool.runtime import checkpoint, chunked, materialize_parts
from wavepool.session import clone_session, set_if_unset
from wavepool.sources import filesystem
from wavepool.sources.tables import SCHEMAS
from wavepool.sources.wave_files import percent_decode, relative_path, scan_folder
from wavepool.sources.wave_scans import SharedScan, WaveColumns, plan_shared_scans
from wavepool.sources.wide_schemas import LABEL_KEY, VALUE_LABELS_KEY, read_schemas

PARTITION_PREFIX = "archive_id="
# Maximum number of scans per query plan, regardless of how many schemas the archive has.
SCANS_PER_JOB = 32

_VALUE_PREFIX = "value as "
_LABEL_METADATA_TYPE = (
    f"struct<{LABEL_KEY}: string, {VALUE_LABELS_KEY}: map<string, string>>"
)
_LABELLED_SCHEMA = f"fields array<struct<name: string, type: string, metadata: {_LABEL_METADATA_TYPE}>>"
# Spark can widen these types to double losslessly on read, which reduces type conflicts between waves.
_DOUBLE_SAFE_TYPES = ("byte", "short", "integer", "void")


def read_waves(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per wave under ``root``, with its ``folder`` and the ``variables`` of its first file."""
    root = filesystem.qualify_path(spark, root)
    files = scan_folder(create_wide_session(spark), root).withColumn(
        "folder", _extract_wave_folder(spark, root, F.col("path"))
    )
    schemas = read_schemas(
        files.groupBy("folder").agg(F.min("path").alias("path")), root
    )
    folder = F.col("folder")
    encoded_id = F.when(
        folder.startswith(PARTITION_PREFIX),
        F.substr(folder, F.lit(len(PARTITION_PREFIX) + 1)),
    )
    waves = schemas.select(
        F.coalesce(percent_decode(encoded_id), folder).alias("archive_id"),
        F.lit(root).alias("root"),
        "folder",
        F.from_json("schema", _LABELLED_SCHEMA)["fields"].alias("variables"),
    )
    return materialize_parts(spark, [waves], waves.schema)


def extract_variable_codebook(waves: DataFrame) -> DataFrame:
    """Return one data dictionary row per wave and column. Unlabelled columns get a null label."""
    variables = waves.select(
        *WAVE_KEY, F.posexplode("variables").alias("place", "variable")
    )
    return variables.select(
        *WAVE_KEY,
        F.col("variable.name").alias("var_name"),
        F.col(f"variable.metadata.{LABEL_KEY}").alias("var_label"),
        (F.col("place") + 1).alias("var_pos"),
    )


def extract_column_value_labels(waves: DataFrame) -> DataFrame:
    """Return the value labels of every column in every wave."""
    entries = F.explode(f"metadata.{VALUE_LABELS_KEY}").alias(
        "value_code", "value_label"
    )
    return waves.select(*WAVE_KEY, F.inline("variables")).select(
        *WAVE_KEY, F.col("name").alias("var_name"), entries
    )


def load_wide_responses(waves: DataFrame, selection: Lookup) -> DataFrame:
    """Eagerly load the responses to the selected variables. Waves with no selected variables are not read."""
    return materialize_parts(
        waves.sparkSession, iter_response_scans(waves, selection), SCHEMAS["responses"]
    )


def iter_response_scans(waves: DataFrame, selection: Lookup) -> Iterator[DataFrame]:
    """Yield the DataFrames that ``load_wide_responses`` combines, one per job.

    The driver holds only what the reader needs: folders and columns. Each DataFrame is joined only to the
    selected variables of its own waves, because the number of jobs grows with the number of waves.
    """
    selected_vars = Lookup.of(selection.table.select(*VARIABLE_KEY).distinct())
    selected_waves = Lookup.of(
        selected_vars.table.select(*WAVE_KEY).distinct()
    ).join_onto(waves, WAVE_KEY, "left_semi")
    if not (locations := selected_waves.select("root", "folder").collect()):
        return
    spark = create_wide_session(waves.sparkSession)
    root = locations[0].root

    def read_folders(schema: StructType | str, folders: Iterable[str]) -> DataFrame:
        paths = (filesystem.escape_glob(f"{root}/{folder}") for folder in folders)
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def read_as_long(scan: SharedScan) -> DataFrame:
        wide_df = read_folders(
            ", ".join(
                f"{quoted_name(name)} {dtype}" for name, dtype in scan.columns.items()
            ),
            scan.folders,
        )
        # Make the helper column's name longer than every variable name so that it cannot collide with one.
        origin_name = "_" + max(["origin", *scan.columns], key=len)
        metadata = wide_df.metadataColumn("_metadata")
        origin = F.struct(
            metadata["file_path"].alias("path"), metadata["row_index"].alias("row")
        ).alias(origin_name)
        long_df = to_long(
            project_wave(wide_df, list(scan.columns), [origin]), [origin_name]
        )
        return long_df.select(f"{quoted_name(origin_name)}.*", "*").drop(origin_name)

    offsets = checkpoint(
        compute_file_offsets(
            read_folders(StructType(), (row.folder for row in locations)),
            selected_waves,
            root,
        )
    )
    folder_vars = Lookup.of(
        Lookup.of(selected_waves.select(*WAVE_KEY, "folder")).join_onto(
            selected_vars.table, WAVE_KEY
        )
    )
    jobs = chunked(
        plan_shared_scans(_iter_wave_columns(selected_waves, offsets, selected_vars)),
        SCANS_PER_JOB,
    )
    # Divide the cores among a job's scans. Otherwise each scan gets one task per core, and every task
    # reports metrics for all scans.
    min_partitions = -(
        -spark.sparkContext.defaultParallelism // max(map(len, jobs), default=1)
    )
    set_if_unset(spark, {"spark.sql.files.minPartitionNum": str(min_partitions)})
    for scans in jobs:
        folders = ", ".join(
            quoted_text(folder) for scan in scans for folder in scan.folders
        )
        filter_to_job = methodcaller("where", f"folder IN ({folders})")
        responses = assign_case_ids(
            union_waves(map(read_as_long, scans)), filter_to_job(offsets)
        )
        yield to_value_codes(
            folder_vars.narrowed(filter_to_job)
            .select(*VARIABLE_KEY)
            .join_onto(responses, VARIABLE_KEY, "left_semi")
        )


def compute_file_offsets(scan: DataFrame, waves: DataFrame, root: str) -> DataFrame:
    """Return each file's ``path``, ``n_rows`` and ``n_before``, its row offset within its wave in path order.

    Counting rows reads no data columns, and only the file list is sorted.
    """
    row_counts = scan.groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.count("*").alias("n_rows")
    )
    decoded_path = percent_decode(F.col("path"))
    files = row_counts.withColumn(
        "folder", _extract_wave_folder(scan.sparkSession, root, decoded_path)
    )
    running_total = F.sum("n_rows").over(
        Window.partitionBy("folder").orderBy(decoded_path)
    )
    return files.withColumn("n_before", running_total - F.col("n_rows")).join(
        waves.select(*WAVE_KEY, "folder"), "folder"
    )


def assign_case_ids(rows: DataFrame, offsets: DataFrame) -> DataFrame:
    """Replace the file ``path`` and ``row`` index with ``archive_id`` and a ``caseid`` starting at 1 in each wave.

    Row indexes do not depend on how a file is split across tasks, and respondents are never sorted.
    """
    with_offsets = Lookup.of(offsets.select("path", *WAVE_KEY, "n_before")).join_onto(
        rows, ["path"]
    )
    caseid = (F.col("n_before") + F.col("row") + 1).alias("caseid")
    return with_offsets.select(*WAVE_KEY, caseid, *rows.drop("path", "row").columns)


def project_wave(
    wave: DataFrame, variables: Sequence[str], ids: Sequence[Column] = ()
) -> DataFrame:
    """Select the ``ids`` columns followed by the given variables, whose names may contain dots."""
    return wave.select(*ids, *map(quoted_name, variables))


def strip_labels(wave: DataFrame) -> DataFrame:
    """Remove label metadata, which would be incorrect for rows from another wave."""
    # Aliasing a column directly inherits its metadata; aliasing an expression does not.
    return wave.selectExpr(
        *(f"coalesce({name}) AS {name}" for name in map(quoted_name, wave.columns))
    )


def to_long(wave: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Unpivot to one row per respondent and variable, keeping nulls, with one value column per data type."""
    value_cols = {
        name: _VALUE_PREFIX + dtype for name, dtype in wave.dtypes if name not in ids
    }
    arrays = {"var_name": map(quoted_text, value_cols)} | {
        quoted_name(value_col): [
            quoted_name(name) if value_cols[name] == value_col else "NULL"
            for name in value_cols
        ]
        for value_col in sorted(set(value_cols.values()))
    }
    ids = list(map(quoted_name, ids))
    # Spark's built-in unpivot would create one projection per variable, and requires a single value type.
    arrays_df = wave.selectExpr(
        *ids,
        *(f"array({', '.join(values)}) AS {name}" for name, values in arrays.items()),
    )
    return arrays_df.selectExpr(*ids, f"inline(arrays_zip({', '.join(arrays)}))")


def to_value_codes(long_df: DataFrame) -> DataFrame:
    """Coalesce the typed value columns from ``to_long`` into a single ``value_code`` column."""
    value_fields = [
        field for field in long_df.schema if field.name.startswith(_VALUE_PREFIX)
    ]
    code = F.coalesce(
        *(
            canonical_code(F.col(quoted_name(field.name)), field.dataType)
            for field in value_fields
        )
    )
    return long_df.withColumn("value_code", code).drop(
        *(field.name for field in value_fields)
    )


def union_waves(waves: Mapping[str, DataFrame] | Iterable[DataFrame]) -> DataFrame:
    """Union waves by column name, dropping labels and filling missing columns with null.

    If ``waves`` is a mapping, its keys become the ``archive_id`` column.
    """
    if isinstance(waves, Mapping):
        waves = (
            wave.select(F.lit(archive_id).alias("archive_id"), "*")
            for archive_id, wave in waves.items()
        )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(strip_labels, waves),
    )


def create_wide_session(spark: SparkSession) -> SparkSession:
    """Clone the session with settings tuned for reading many wide tables."""
    settings = {
        # Within a wave, q1 and Q1 are distinct variables.
        "spark.sql.caseSensitive": "true",
        # The reader allocates this many values for every column of every file it opens.
        "spark.sql.parquet.columnarReaderBatchSize": "256",
        # Avoid launching a separate listing task for every wave folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    return clone_session(spark, settings)


def _extract_wave_folder(spark: SparkSession, root: str, path: Column) -> Column:
    return F.substring_index(relative_path(spark, root, path), "/", 1)


def _iter_wave_columns(
    waves: DataFrame, offsets: DataFrame, selected_vars: Lookup
) -> Iterator[WaveColumns]:
    """Yield each wave's input to scan planning.

    An unselected column matters only if another wave selects the same name with a different type.
    """
    read_type = (
        F.when(F.col("type").isin(*_DOUBLE_SAFE_TYPES), "double")
        .otherwise(F.col("type"))
        .alias("type")
    )
    columns = waves.select(
        *WAVE_KEY, "folder", F.inline("variables")
    ).withColumnRenamed("name", "var_name")
    flagged_vars = selected_vars.narrowed(
        lambda df: df.withColumn("is_wanted", F.lit(True))
    )
    columns = checkpoint(
        flagged_vars.join_onto(
            columns.select(*VARIABLE_KEY, "folder", read_type), VARIABLE_KEY, "left"
        )
    )
    has_type_conflict = (
        F.bool_or("is_wanted") & (F.min("type") != F.max("type"))
    ).alias("is_contested")
    type_conflicts = Lookup.of(
        columns.groupBy("var_name").agg(has_type_conflict).filter("is_contested")
    )

    def collect_columns(flag: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col(f"is_{flag}"), F.struct("var_name", "type")))
        ).alias(flag)

    relevant_columns = type_conflicts.join_onto(columns, ["var_name"], "left").filter(
        "is_wanted OR is_contested"
    )
    schemas = (
        relevant_columns.groupBy("folder")
        .agg(collect_columns("wanted"), collect_columns("contested"))
        .filter(F.size("wanted") > 0)
    )
    with_row_counts = schemas.join(
        offsets.groupBy("folder").agg(F.sum("n_rows").alias("n_rows")), "folder"
    )
    for wave in sorted(
        with_row_counts.collect(), key=lambda wave: (wave.wanted, wave.folder)
    ):
        yield WaveColumns(
            wave.folder, wave.n_rows, dict(wave.wanted), dict(wave.contested)
        )
