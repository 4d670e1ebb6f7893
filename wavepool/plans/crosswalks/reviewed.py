"""Jobs for the manually reviewed crosswalk, which is ingested as a change log of analyst edits."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.functions.search import in_range
from wavepool.keys import CODE_KEY
from wavepool.operators.crosswalk import (
    find_crosswalk_gaps,
    get_latest_edits,
    recode_covered,
    filter_to_variables,
    get_active_mappings,
    suggest_mappings,
    unmapped_codes,
)
from wavepool.operators.joins import Lookup
from wavepool.operators.reshape import find_conflicting_answers, to_wide
from wavepool.operators.selection import split_ballot_variables
from wavepool.operators.validation import require_unique_key
from wavepool.runtime import checkpoint
from wavepool.sources.archives import Archive
from wavepool.sources.store import Store
from wavepool.sources.stored_crosswalk import StoredCrosswalk
from wavepool.sources.tables import read_table

BACKGROUND_TARGETS = ("sex", "education", "settlement")


def read_reviewed_crosswalk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the active mappings after applying every edit in ``crosswalk_edits``."""
    return get_active_mappings(
        get_latest_edits(read_table(spark, input_dir, "crosswalk_edits"))
    )


def merge_crosswalk_edits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored crosswalk and return the result.

    The change log is merged in batches of ascending ``edit_id``. Each batch rewrites only the waves it
    changes. The merge is idempotent, and the result does not depend on the batch boundaries.
    """
    store = Store(spark, output_dir)
    edits = read_table(spark, input_dir, "crosswalk_edits")
    quantiles = [batch_index / n_batches for batch_index in range(n_batches)]
    batch_starts = (
        edits.agg(F.percentile_approx("edit_id", quantiles, 100)).first()[0] or []
    )
    for start, end in pairwise([None, *batch_starts[1:], None]):
        crosswalk = merge_edit_batch(
            store, edits.filter(in_range(F.col("edit_id"), start, end))
        )
    return crosswalk


def merge_edit_batch(store: Store, edits: DataFrame) -> DataFrame:
    """Merge a batch of edits into the stored crosswalk and return the updated mappings."""
    crosswalk = StoredCrosswalk(store)
    crosswalk.merge(edits)
    return crosswalk.mappings()


def apply_reviewed_crosswalk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    targets: Sequence[str] = BACKGROUND_TARGETS,
) -> DataFrame:
    """Recode the background questions of all waves with the reviewed crosswalk, one column per target.

    Writes ``recoded_background``, ``background_unmapped_codes`` and ``background_conflicts``.
    """
    mappings = read_reviewed_crosswalk(spark, input_dir)
    crosswalk = Lookup.of(require_unique_key(mappings, CODE_KEY, "the crosswalk"))
    recoded_df = recode_covered(
        Archive.from_tables(spark, input_dir).responses_to(crosswalk), crosswalk
    )
    answers = checkpoint(recoded_df.withColumnRenamed("target_value", "value"))
    split_ballot_answers = filter_to_variables(
        answers, crosswalk.narrowed(split_ballot_variables)
    )
    return Store(spark, output_dir).write_all(
        recoded_background=to_wide(
            answers, targets, counts={"n_unmapped": F.isnull("target_var")}
        ),
        background_unmapped_codes=unmapped_codes(answers),
        background_conflicts=find_conflicting_answers(split_ballot_answers),
    )["recoded_background"]


def unmapped_code_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List observed codes missing from the reviewed crosswalk, and mappings that match no response."""
    archive = Archive.from_tables(spark, input_dir)
    crosswalk = Lookup.of(read_reviewed_crosswalk(spark, input_dir))
    return find_crosswalk_gaps(
        archive.responses_to(crosswalk), crosswalk, archive.value_labels
    )


def suggest_crosswalk_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest mappings for unmapped codes, based on reviewed mappings with the same wording."""
    return suggest_mappings(
        Lookup.of(read_reviewed_crosswalk(spark, input_dir)),
        read_table(spark, input_dir, "value_labels"),
        read_table(spark, input_dir, "var_dictionary"),
    )
