"""Reference SQL for the update jobs."""

from shoalmark.plans.common_sql import TAXON, with_sample_keys, nan_to_null, same, total
from shoalmark.plans.scoring_sql import latest_upload_sql, scorecard_sql

REVISED_METADATA = """(
    SELECT * FROM survey_metadata ANTI JOIN metadata_revisions USING (sample_url)
    UNION ALL BY NAME
    SELECT * EXCLUDE (revised_at, withdrawn) FROM metadata_revisions
    QUALIFY NOT withdrawn AND row_number() OVER (
        PARTITION BY sample_url ORDER BY revised_at DESC, revision_id DESC) = 1)"""


def _merge_uploads_sql(facts: str, uploads: str) -> str:
    return f"""(
        SELECT * FROM {facts} ANTI JOIN {uploads} USING (sample_url)
        UNION ALL BY NAME SELECT * EXCLUDE (campaignid, sample) FROM {latest_upload_sql(uploads)})"""


def _merge_summary_sql(source: str, merged_facts: str, value_col: str) -> str:
    return f"""
        SELECT '{source}' AS source, sample_url, upload_id, count(*) AS n_rows,
               count(DISTINCT [{TAXON}]) AS taxa, {total(value_col)} AS individuals
        FROM {merged_facts} GROUP BY sample_url, upload_id"""


_MERGED_COUNTS = _merge_uploads_sql("survey_counts", "count_uploads")
_MERGED_LENGTHS = _merge_uploads_sql("survey_lengths", "length_uploads")

METADATA_REVISION_UPSERT = f"""
    SELECT DISTINCT * REPLACE ({nan_to_null("depth_m")} AS depth_m) FROM {REVISED_METADATA}"""

UPLOAD_MERGE = f"""
    {_merge_summary_sql("count", _MERGED_COUNTS, "count")} UNION ALL {_merge_summary_sql("length", _MERGED_LENGTHS, "number")}"""

SCORECARD_REFRESH = scorecard_sql(
    REVISED_METADATA,
    with_sample_keys(_MERGED_COUNTS, "metadata"),
    with_sample_keys(_MERGED_LENGTHS, "metadata"),
)


def _change_log_sql(
    source: str, facts: str, uploads: str, fish_count_expr: str, measurements_expr: str
) -> str:
    return f"""(
        WITH versions AS (
            SELECT *, row_number() OVER ordered AS version,
                   lag(upload_id) OVER ordered AS previous_upload_id
            FROM (SELECT DISTINCT sample_url, uploaded_at, upload_id FROM {uploads})
            WINDOW ordered AS (PARTITION BY sample_url ORDER BY uploaded_at, upload_id)),
        contents AS (
            SELECT sample_url, version, {TAXON}, {fish_count_expr} AS fish, {measurements_expr} AS measurements
            FROM (SELECT *, 0 AS version FROM {facts} UNION ALL BY NAME
                  FROM {uploads} JOIN versions USING (sample_url, uploaded_at, upload_id))
            GROUP BY ALL),
        compared AS (
            SELECT DISTINCT v.*, {TAXON} FROM versions v JOIN contents c USING (sample_url)
            WHERE c.version IN (v.version, v.version - 1))
        SELECT '{source}' AS source, c.sample_url, uploaded_at, upload_id,
               c.family, c.genus, c.species, previous_upload_id,
               CASE WHEN o.fish IS NULL THEN 'added' WHEN n.fish IS NULL THEN 'removed'
                    WHEN o.fish <> n.fish THEN 'recounted'
                    WHEN o.measurements IS DISTINCT FROM n.measurements THEN 'remeasured'
               END AS change, o.fish AS old_fish, n.fish AS new_fish
        FROM compared c
        LEFT JOIN contents o ON o.version = c.version - 1 AND {same("c", "o", _RECORD_KEY)}
        LEFT JOIN contents n ON n.version = c.version AND {same("c", "n", _RECORD_KEY)}
        WHERE change IS NOT NULL)"""


_RECORD_KEY = f"sample_url, {TAXON}"
_MEASUREMENTS = f"list_sort(list([{nan_to_null('length_mm')}, number]))"

UPLOAD_CHANGE_LOG = f"""
    {_change_log_sql("count", "survey_counts", "count_uploads", "max(coalesce(count, 0))", "NULL")}
    UNION ALL
    {_change_log_sql("length", "survey_lengths", "length_uploads", total("number"), _MEASUREMENTS)}"""
