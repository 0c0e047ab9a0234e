"""Publish a cleaned, analysis-ready release of a survey."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoalmark.cluster import files
from shoalmark.cluster.parallel import run_concurrently
from shoalmark.operators.joins import union_tables
from shoalmark.operators.release import RELEASED, summarise_verdicts, assign_verdicts
from shoalmark.session import tune_session_for_input
from shoalmark.sources.tables import SURVEY_TABLES, SurveyFolder, save_tables
from shoalmark.standard import STANDARD, SurveyStandard
from shoalmark.survey import Survey


def _write_release_tables(judged: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a table's released and withheld rows separately, then read back and union both."""
    is_released = col("verdict") == RELEASED
    output_tables = {
        name: judged.filter(is_released).drop("verdict"),
        f"withheld_{name}": judged.filter(~is_released),
    }
    released, withheld = save_tables(output_tables, output_dir)
    return union_tables(released.withColumn("verdict", lit(RELEASED)), withheld)


def analysis_ready_release(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_score: float = 75.0,
    standard: SurveyStandard = STANDARD,
) -> DataFrame:
    """Publish valid rows from campaigns meeting ``min_score`` and summarise all rows by verdict.

    Released tables keep their input table names, so any job can read the release. All other rows
    are written unchanged, with their ``verdict``, to ``withheld_...`` tables. The marker file
    ``release.txt`` contains 'complete' only when all six tables are from the same finished run.
    """
    spark = tune_session_for_input(spark, data_dir)
    folder = SurveyFolder(spark, data_dir)
    output_dir = folder.output_folder(output_dir)
    validated = assign_verdicts(folder.survey, folder.catalogue, min_score, standard)
    marker_path = files.child(output_dir, "release.txt")
    files.write_marker(spark, marker_path, "writing")
    write_tasks = [
        partial(_write_release_tables, df, output_dir, t.name)
        for df, t in zip(validated, SURVEY_TABLES)
    ]
    saved_tables = run_concurrently(spark, write_tasks)
    files.write_marker(spark, marker_path, "complete")
    return summarise_verdicts(Survey(*saved_tables))
