"""SQL equivalents of the reconciliation jobs."""

from shoalmark.plans.common_sql import (
    FULLY_SUCCESSFUL,
    MAXN,
    SAMPLES,
    SIGHTING,
    TAXON,
    with_sample_keys,
    percent,
    pooled_lengths,
    same,
    strict_sum,
    count_if,
    total,
)

_LENGTHS_NOT_UPLOADED = "bool_and(successful_length IS NOT DISTINCT FROM 'No')"
_RECORD_JOIN_CONDITION = same("a", "b", f"sample_url, {TAXON}")

LENGTH_TOTALS = f"SELECT * FROM {pooled_lengths(with_sample_keys('survey_lengths'))}"

COUNT_LENGTH_RECONCILIATION = f"""
    SELECT c.sample_url, c.campaignid, c.sample, c.family, c.genus, c.species, count,
           stereo_maxn, number_length, number_length - count AS difference,
           successful_count, successful_length
    FROM {with_sample_keys("survey_counts")} c
    LEFT JOIN ({LENGTH_TOTALS}) t ON {same("c", "t", SIGHTING)}
    LEFT JOIN survey_metadata m ON c.sample_url = m.sample_url"""

CAMPAIGN_TOTALS = f"""
    SELECT campaignid,
           {count_if("source = 'metadata'")} AS metadata_rows,
           {count_if("source = 'count'")} AS count_rows,
           {count_if("source = 'length'")} AS length_rows,
           {strict_sum("count", "source = 'count'")} AS total_count,
           {strict_sum("number", "source = 'length'")} AS total_number,
           {_LENGTHS_NOT_UPLOADED} FILTER (source = 'metadata') AS length_not_uploaded
    FROM (SELECT 'metadata' AS source, * FROM survey_metadata
          UNION ALL BY NAME SELECT 'count' AS source, * FROM {with_sample_keys("survey_counts")}
          UNION ALL BY NAME SELECT 'length' AS source, * FROM {with_sample_keys("survey_lengths")})
    GROUP BY campaignid"""

CAMPAIGNS_WITHOUT_LENGTHS = f"""
    SELECT campaignid, count(*) AS metadata_rows, {_LENGTHS_NOT_UPLOADED} AS length_not_uploaded
    FROM survey_metadata GROUP BY campaignid"""


def _unmatched_records_sql(
    side: str, table: str, value_col: str, other_table: str
) -> str:
    return f"""
        SELECT sample_url, {TAXON}, campaignid, '{side}' AS side,
               count(*) AS n_rows, {total(value_col)} AS individuals
        FROM {table} a JOIN {SAMPLES} USING (sample_url)
        WHERE {FULLY_SUCCESSFUL} AND NOT EXISTS (FROM {other_table} b WHERE {_RECORD_JOIN_CONDITION})
        GROUP BY sample_url, {TAXON}, campaignid"""


ONE_SIDED_RECORDS = f"""
    {_unmatched_records_sql("count_only", "survey_counts", "count", "survey_lengths")}
    UNION ALL {_unmatched_records_sql("length_only", "survey_lengths", "number", "survey_counts")}"""

OBSERVER_AGREEMENT = f"""
    WITH records AS (
        SELECT a.sample_url, {total("number")} - maxn AS gap
        FROM {MAXN} a LEFT JOIN survey_lengths b ON {_RECORD_JOIN_CONDITION}
        GROUP BY a.sample_url, a.family, a.genus, a.species, maxn)
    SELECT nullif(observer_length, 'Unknown') AS observer_length,
           count(DISTINCT sample_url) AS samples, count(*) AS records,
           {percent(count_if("gap = 0"), "count(*)")} AS agreeing_pct,
           {total("greatest(gap, 0)")} AS surplus, {total("greatest(-gap, 0)")} AS shortfall
    FROM records JOIN {SAMPLES} USING (sample_url)
    WHERE {FULLY_SUCCESSFUL} GROUP BY 1"""
