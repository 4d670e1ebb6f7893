"""Jobs that explore the archive's questions through the text of their variable labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.functions.labels import wording
from wavepool.operators.catalog import frequent_words, recurring_questions, tag_concepts
from wavepool.operators.families import group_label_families
from wavepool.operators.selection import union_selections, collect_wave_variables
from wavepool.operators.similar_wordings import find_similar_wordings
from wavepool.operators.waves import attach_wave_metadata
from wavepool.plans.battery.question import TrustBattery
from wavepool.plans.inputs import read_wave_metadata
from wavepool.plans.scale.question import ScaleQuestion
from wavepool.sources.label_rules import read_label_rules
from wavepool.sources.tables import read_table
from wavepool.study import DEFAULT_STUDY, Study


def label_word_counts(
    spark: SparkSession, input_dir: str, n_words: int = 200
) -> DataFrame:
    """Return the most frequent words in variable labels, excluding stop words, e.g. for a word cloud."""
    stop_words = read_label_rules(spark, input_dir).patterns("stop")
    return frequent_words(
        read_table(spark, input_dir, "var_dictionary"), stop_words, n_words
    )


def concept_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match all labels against all ``concept`` rules at once, to show which waves cover each concept."""
    matches = tag_concepts(
        read_table(spark, input_dir, "var_dictionary"),
        read_label_rules(spark, input_dir).concepts(),
    )
    waves = read_wave_metadata(spark, input_dir, "programme", "wave", "timeframe")
    return attach_wave_metadata(matches, waves)


def wave_read_plan(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the columns that each series needs from each wave, to plan which data to order or download."""
    rules = read_label_rules(spark, input_dir)
    dictionary = read_table(spark, input_dir, "var_dictionary")
    questions_by_series = {
        "left_right": ScaleQuestion(rules, study),
        "trust": TrustBattery(rules, study),
    }
    read_plans = (
        collect_wave_variables(question.select(dictionary)).select(
            F.lit(name).alias("series"), "*"
        )
        for name, question in questions_by_series.items()
    )
    return union_selections(*read_plans).withColumn(
        "var_names", F.array_join("var_names", ", ")
    )


def repeated_questions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the questions that a programme asked in several waves, as candidates for time series."""
    waves = read_wave_metadata(spark, input_dir, "programme", "year")
    return recurring_questions(read_table(spark, input_dir, "var_dictionary"), waves)


def question_families(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the label variants of each question, tracking label changes across all releases."""
    dictionary = read_table(spark, input_dir, "var_dictionary")
    updates = read_table(spark, input_dir, "dictionary_updates")
    return group_label_families(
        dictionary.unionByName(updates.select(*dictionary.columns))
    )


def similar_label_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of near-duplicate wordings (at least 80% word overlap) that exact matching would miss."""
    labels = (
        read_table(spark, input_dir, "var_dictionary").select("var_label").distinct()
    )
    return find_similar_wordings(
        labels.select(wording(F.col("var_label")).alias("wording"))
    )
