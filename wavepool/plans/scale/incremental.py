"""Incremental loading of new waves into the harmonized left-right table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.keys import WAVE_KEY
from wavepool.operators.crosswalk import attach_targets
from wavepool.operators.harmonize import WAVE_METADATA_COLUMNS, harmonize_wide
from wavepool.operators.joins import Lookup
from wavepool.operators.selection import get_distinct_waves
from wavepool.operators.waves import scan_waves
from wavepool.plans.inputs import read_wave_metadata
from wavepool.plans.scale.question import TARGET, ScaleQuestion
from wavepool.runtime import checkpoint
from wavepool.sources.increments import IncrementalWaveTable
from wavepool.sources.store import Store
from wavepool.sources.tables import read_table
from wavepool.study import DEFAULT_STUDY, Study

HARMONIZED_SCHEMA = (
    "archive_id string, caseid bigint, id bigint, weight double, country string, lrscale double, "
    "year int, wave string, mid_survey date, timeframe string, weight_cal double"
)


@dataclass(frozen=True)
class GrowingScaleTable:
    """The harmonized left-right table, written incrementally.

    Weights are calibrated per wave, so adding a wave never changes existing rows. All of a wave's
    responses must arrive in the same batch, because committed waves are not reprocessed.
    """

    stored: IncrementalWaveTable
    question: ScaleQuestion
    selection: Lookup
    waves: Lookup

    @classmethod
    def open(
        cls, input_dir: str, store: Store, study: Study = DEFAULT_STUDY
    ) -> "GrowingScaleTable":
        """Open the table in ``store``, using the dictionary, rules and wave metadata in ``input_dir``."""
        spark = store.spark
        question = ScaleQuestion.load(spark, input_dir, study)
        return cls(
            IncrementalWaveTable(
                store, "harmonized_scale_increments", HARMONIZED_SCHEMA
            ),
            question,
            Lookup.of(question.select(read_table(spark, input_dir, "var_dictionary"))),
            read_wave_metadata(spark, input_dir, *WAVE_METADATA_COLUMNS),
        )

    def extend(self, responses: DataFrame) -> None:
        """Append and commit pending waves. Idempotent, and safe to retry after an interrupted run."""
        increment = self.write_unfinished(responses)
        if increment is not None:
            self.stored.finish(increment)

    def write_unfinished(self, responses: DataFrame) -> str | None:
        """Write the rows of pending waves, if any, without committing. First phase of ``extend``."""
        available_waves = Lookup.of(get_distinct_waves(responses))
        eligible_waves = available_waves.join_onto(
            get_distinct_waves(self.selection.table), WAVE_KEY, "left_semi"
        )
        pending_waves = Lookup.of(
            eligible_waves.join(self.stored.finished_waves(), "archive_id", "left_anti")
        )
        if pending_waves.n_rows == 0:
            return None
        new_respondents = checkpoint(
            self.question.respondents(
                attach_targets(scan_waves(responses, pending_waves), self.selection)
            )
        )
        return self.stored.write_rows(
            harmonize_wide(new_respondents, [TARGET], self.waves), pending_waves.table
        )

    def totals(self) -> DataFrame:
        """Compute control totals per stored wave; ``n_cases`` below ``n`` indicates duplicate rows."""
        return (
            self.stored.rows()
            .groupBy(*WAVE_KEY)
            .agg(
                F.count("*").alias("n"),
                F.count_distinct("caseid").alias("n_cases"),
                F.count(TARGET).alias("n_valid"),
                F.sum(TARGET).alias(f"{TARGET}_sum"),
                F.sum("weight").alias("weight_sum"),
            )
        )


def extend_harmonized_scale(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Harmonize only the waves missing from the stored left-right table, and return the full table."""
    table = GrowingScaleTable.open(input_dir, Store(spark, output_dir), study)
    table.extend(read_table(spark, input_dir, "responses"))
    return table.stored.rows()
