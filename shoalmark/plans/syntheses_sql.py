"""Reference SQL for the synthesis jobs."""

from shoalmark.plans.common_sql import (
    SIGHTING,
    TAXON,
    with_sample_keys,
    nan_to_null,
    same,
    count_if,
    total,
)

ALL_ROWS = """(
    SELECT 'metadata' AS source, synthesis_id, sample_url, NULL AS count, NULL AS number
    FROM survey_metadata
    UNION ALL SELECT 'count', synthesis_id, sample_url, count, NULL FROM survey_counts
    UNION ALL SELECT 'length', synthesis_id, sample_url, NULL, number FROM survey_lengths)"""

FACT_TOTALS = f"""
    {count_if("source = 'count'")} AS count_rows, {count_if("source = 'length'")} AS length_rows,
    {total("count")} AS total_count, {total("number")} AS total_number"""

SYNTHESIS_EXTRACT = f"""
    SELECT sample_url, {count_if("source = 'metadata'")} AS metadata_rows, {FACT_TOTALS}
    FROM {ALL_ROWS} WHERE synthesis_id = '21' GROUP BY sample_url"""


def _zero_filled_summary_sql(source: str, facts: str, value_col: str) -> str:
    return f"""(
        WITH samples AS (SELECT DISTINCT sample_url FROM survey_metadata WHERE synthesis_id = '21'),
        facts AS (FROM {facts} WHERE synthesis_id = '21'),
        kept AS (
            SELECT t.*, (SELECT count(*) FROM samples) AS all_samples,
                   count(DISTINCT f.sample_url) AS occupied, count(f.sample_url) AS n_rows,
                   {count_if(f"{value_col} = 0")} AS zeros, {total(value_col)} AS individuals
            FROM (SELECT DISTINCT {TAXON} FROM facts) t
            LEFT JOIN (FROM facts SEMI JOIN samples USING (sample_url)) f ON {same("t", "f", TAXON)}
            GROUP BY t.family, t.genus, t.species)
        SELECT '{source}' AS source, {TAXON}, all_samples AS samples,
               n_rows + all_samples - occupied AS saved_rows,
               zeros + all_samples - occupied AS zero_rows, individuals
        FROM kept WHERE all_samples > 0)"""


SYNTHESIS_EXTRACT_WITH_ZEROS = f"""
    {_zero_filled_summary_sql("count", "survey_counts", "count")}
    UNION ALL {_zero_filled_summary_sql("length", "survey_lengths", "number")}"""

SYNTHESIS_ARCHIVE_WRITE = f"""
    SELECT source, synthesis_id, count(*) AS stored_rows, count(DISTINCT sample_url) AS samples
    FROM {ALL_ROWS} GROUP BY ALL"""

KEYED_FACT_TABLES = f"""
    SELECT 'count' AS source, sample_url, {SIGHTING}, caab_code,
           NULL::DOUBLE AS length_mm, count AS individuals
    FROM {with_sample_keys("survey_counts")}
    UNION ALL
    SELECT 'length', sample_url, {SIGHTING}, caab_code, {nan_to_null("length_mm")}, number
    FROM {with_sample_keys("survey_lengths")}"""
