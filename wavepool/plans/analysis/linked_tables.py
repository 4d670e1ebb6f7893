"""Write the two pooled tables bucketed by respondent, so that later joins between them need no shuffle."""

from pyspark.sql import DataFrame, SparkSession

from wavepool.keys import RESPONDENT_KEY
from wavepool.plans.battery.pooling import build_harmonized_battery_tables
from wavepool.plans.scale.pooling import build_harmonized_scale_tables
from wavepool.plans.scale.question import TARGET
from wavepool.runtime import run_concurrently
from wavepool.sources.archives import Archive
from wavepool.sources.store import Store
from wavepool.study import DEFAULT_STUDY, Study


def link_trust_to_placement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    n_buckets: int = 0,
) -> DataFrame:
    """Store both pooled tables in buckets of respondents, and give each trust answer its left-right placement.

    The tables of ``harmonize_scale_wide`` and ``harmonize_battery_long`` all come into force together. By
    default there is a bucket for each core. Placement and weight are null where a wave did not ask for it.
    """
    store = Store(spark, output_dir, n_buckets or spark.sparkContext.defaultParallelism)
    archive = Archive.from_tables(spark, input_dir)
    scale_tables, battery_tables = run_concurrently(
        spark,
        lambda: build_harmonized_scale_tables(spark, archive, input_dir, study),
        lambda: build_harmonized_battery_tables(spark, archive, input_dir, study),
    )
    store.write_all(**scale_tables, **battery_tables)
    return join_trust_with_placement(store)


def join_trust_with_placement(store: Store) -> DataFrame:
    """Add the stored placement and calibrated weight to the stored trust answers with a bucketed left join."""
    placements = store.read("harmonized_scale").select(
        *RESPONDENT_KEY, TARGET, "weight_cal"
    )
    return store.read("harmonized_battery").join(
        placements.hint("merge"), list(RESPONDENT_KEY), "left"
    )
