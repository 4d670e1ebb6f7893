"""Jobs that process the text codebooks of waves whose responses have not been ingested."""

from pyspark.sql import DataFrame, SparkSession

from wavepool.operators.codebook import parse_entries, compute_reported_nonresponse
from wavepool.sources.tables import read_table
from wavepool.study import DEFAULT_STUDY, Study


def parse_codebook_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each line of the imported codebooks into variable name, code and label."""
    return parse_entries(read_table(spark, input_dir, "codebook_lines"))


def codebook_nonresponse(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each variable's non-response from the codebook counts, before downloading its data."""
    return compute_reported_nonresponse(
        parse_codebook_entries(spark, input_dir), study.nonresponse_markers
    )
