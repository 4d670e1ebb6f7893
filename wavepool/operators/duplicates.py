"""Detect duplicate respondent records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.keys import RESPONDENT_KEY
from wavepool.operators.joins import Lookup
from wavepool.operators.reshape import drop_system_missing
from wavepool.runtime import checkpoint


def find_duplicate_records(responses: DataFrame) -> DataFrame:
    """Find respondents whose non-missing answers are identical to another's in the same wave.

    To avoid shuffling the entire archive, a first pass reduces each respondent to a hash
    fingerprint before the shuffle. Only records that share a fingerprint are assembled and
    compared in full, so hash collisions cannot cause false positives.
    """
    answers = drop_system_missing(responses)
    fingerprint = F.bit_xor(F.xxhash64("var_name", "value_code")).alias("record")
    candidates = _filter_to_duplicates(
        answers.groupBy(*RESPONDENT_KEY).agg(fingerprint)
    ).select(*RESPONDENT_KEY)
    candidate_answers = Lookup.of(candidates).join_onto(
        answers, RESPONDENT_KEY, "left_semi"
    )
    # The length prefix disambiguates similar pairs, such as (v1, 12) and (v11, 2).
    encoded_pair = F.concat_ws(":", F.length("var_name"), "var_name", "value_code")
    record = F.sort_array(F.collect_list("pair")).alias("record")
    records = (
        candidate_answers.withColumn("pair", encoded_pair)
        .groupBy(*RESPONDENT_KEY)
        .agg(record)
    )
    return _filter_to_duplicates(records).select(
        *RESPONDENT_KEY,
        "first_caseid",
        "n_copies",
        F.size("record").cast("bigint").alias("n_answers")
    )


def _filter_to_duplicates(respondents: DataFrame) -> DataFrame:
    respondents = checkpoint(respondents)
    duplicate_key = ("archive_id", "record")
    groups = respondents.groupBy(*duplicate_key).agg(
        F.min("caseid").alias("first_caseid"), F.count("*").alias("n_copies")
    )
    return Lookup.of(groups.filter(F.col("n_copies") > 1)).join_onto(
        respondents, duplicate_key
    )
