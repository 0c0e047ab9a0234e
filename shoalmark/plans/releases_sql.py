"""SQL equivalent of the release summary."""

from shoalmark.plans.common_sql import (
    MEETS_STANDARD,
    SAMPLES,
    TAXON,
    is_oversize,
    same,
    total,
)
from shoalmark.plans.scoring_sql import CAMPAIGN_SCORECARD


def _rejection_reason_sql(
    success_col: str, value_col: str, oversize_condition: str = "false"
) -> str:
    return f"""CASE
        WHEN m.sample_url IS NULL THEN 'orphan'
        WHEN m.fault IS NOT NULL THEN m.fault
        WHEN m.{success_col} IS DISTINCT FROM 'TRUE' THEN 'unsuccessful'
        WHEN NOT EXISTS (FROM life_history h WHERE {same("h", "f", TAXON)}) THEN 'unknown_taxon'
        WHEN f.{value_col} IS NULL OR f.{value_col} < 0 THEN 'bad_value'
        WHEN {oversize_condition} THEN 'oversize' END"""


ANALYSIS_READY_RELEASE = f"""
    WITH judged_samples AS (
        SELECT m.*, CASE
            WHEN metadata_format < 75 OR count_matches_schema < 75 THEN 'campaign_rejected'
            WHEN NOT ({MEETS_STANDARD}) THEN 'metadata_failed' END AS fault
        FROM {SAMPLES} m JOIN ({CAMPAIGN_SCORECARD}) c ON {same("m", "c", "campaignid")}),
    judged_counts AS (
        SELECT f.*, campaignid, {_rejection_reason_sql("successful_count", "count")} AS fault
        FROM survey_counts f LEFT JOIN judged_samples m ON f.sample_url = m.sample_url),
    judged AS (
        SELECT 'metadata' AS source, m.campaignid, fault, 0 AS fish,
               row_number() OVER (PARTITION BY sample_url) AS nth
        FROM survey_metadata JOIN judged_samples m USING (sample_url)
        UNION ALL
        SELECT 'count', campaignid, fault, count,
               row_number() OVER (PARTITION BY sample_url, {TAXON}, fault ORDER BY count DESC)
        FROM judged_counts
        UNION ALL
        SELECT 'length', campaignid,
               {_rejection_reason_sql("successful_length", "number", is_oversize("f"))}, number, 1
        FROM survey_lengths f LEFT JOIN judged_samples m ON f.sample_url = m.sample_url)
    SELECT source, campaignid, coalesce(fault, if(nth > 1, 'repeat', 'released')) AS verdict,
           count(*) AS n_rows, {total("fish")} AS individuals
    FROM judged GROUP BY ALL"""
