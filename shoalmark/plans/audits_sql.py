"""Reference SQL queries for the audit jobs."""

from shoalmark.plans.common_sql import (
    RULE_VIOLATIONS,
    HAS_VALID_COORDINATES,
    LATITUDE,
    LONGITUDE,
    MEETS_STANDARD,
    SAMPLES,
    SIGHTING,
    STATUSES,
    TAXON,
    cleaned_metadata,
    same,
    count_if,
    total,
)
from shoalmark.plans.syntheses_sql import ALL_ROWS, FACT_TOTALS

_FAILED_RULE_NAMES = ", ".join(
    f"if({rule}, '{name}', NULL)" for name, rule in RULE_VIOLATIONS.items()
)
_FAILED_RULE_COUNTS = ", ".join(
    f"{count_if(rule)} AS bad_{name}" for name, rule in RULE_VIOLATIONS.items()
)
_VALIDATED_METADATA = f"""(
    SELECT *, if({MEETS_STANDARD}, 'passed', 'failed') AS metadata_score,
           concat_ws(',', {_FAILED_RULE_NAMES}) AS failed_rules
    FROM survey_metadata)"""

CLEAN_METADATA = f"SELECT * FROM {cleaned_metadata('survey_metadata')}"

METADATA_VALIDATION = f"""
    SELECT sample_url, campaignid, sample, latitude_dd, longitude_dd, depth_m,
           observer_count, observer_length, metadata_score, failed_rules
    FROM {cleaned_metadata(_VALIDATED_METADATA)}"""

METADATA_RULE_FAILURES = f"""
    SELECT campaignid, {count_if(MEETS_STANDARD)} AS passed, {count_if(f"NOT {MEETS_STANDARD}")} AS failed,
           {_FAILED_RULE_COUNTS}
    FROM survey_metadata GROUP BY campaignid"""


def _vocabulary_query(field: str, allowed_values: str) -> str:
    return f"""
        SELECT '{field}' AS field, {field} AS value, count(*) AS n_rows,
               count(DISTINCT [campaignid]) AS campaigns,
               ({field} IN ({allowed_values})) IS TRUE AS allowed
        FROM survey_metadata GROUP BY {field}"""


METADATA_VOCABULARY = f"""
    {_vocabulary_query("status", STATUSES)}
    UNION ALL {_vocabulary_query("successful_count", "'TRUE', 'FALSE'")}
    UNION ALL {_vocabulary_query("successful_length", "'TRUE', 'FALSE'")}"""

DATE_TIME_FORMAT_CHECK = r"""
    WITH parts AS (
        SELECT DISTINCT sample_url, campaignid, date_time,
               TRY_CAST(date_time[1:10] AS DATE) AS day,
               TRY_CAST(date_time[12:13] AS INT) AS hh,
               TRY_CAST(date_time[15:16] AS INT) AS mm,
               TRY_CAST(date_time[18:19] AS INT) AS ss,
               if(date_time[20] = '-', -1, 1) AS zone_sign,
               coalesce(TRY_CAST(date_time[21:22] AS INT), 0) AS zone_hh,
               coalesce(TRY_CAST(date_time[24:25] AS INT), 0) AS zone_mm
        FROM survey_metadata)
    SELECT sample_url, campaignid, date_time,
           CASE WHEN date_time IS NULL THEN 'missing'
                WHEN NOT regexp_full_match(
                    date_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
                THEN 'malformed'
                WHEN day IS NULL OR date_time[1:4] = '0000' OR hh > 23
                     OR greatest(mm, ss, zone_mm) > 59 OR zone_hh * 60 + zone_mm > 840
                THEN 'impossible'
                ELSE 'valid' END AS verdict,
           CASE WHEN verdict = 'valid' THEN day::TIMESTAMP + to_seconds(
               hh * 3600 + mm * 60 + ss - zone_sign * (zone_hh * 3600 + zone_mm * 60))
           END AS instant
    FROM parts"""

SHARED_COORDINATES = f"""
    SELECT campaignid, {LATITUDE} + 0 AS latitude_dd, {LONGITUDE} + 0 AS longitude_dd,
           count(*) AS samples, min(sample_url) AS first_sample_url
    FROM {SAMPLES} WHERE {HAS_VALID_COORDINATES} GROUP BY 1, 2, 3 HAVING count(*) > 1"""


def _duplicate_keys_query(name: str, table: str, keys: str) -> str:
    return f"""
        SELECT '{name}' AS check_name, {keys}, {total("copies")} AS n_rows, count(*) AS versions
        FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)
        GROUP BY {keys} HAVING sum(copies) > 1"""


DUPLICATE_KEY_AUDIT = f"""
    SELECT check_name, sample_url, {SIGHTING}, n_rows, versions
    FROM ({_duplicate_keys_query("metadata_url", "survey_metadata", "sample_url")}
          UNION ALL BY NAME {_duplicate_keys_query("metadata_name", "survey_metadata", "campaignid, sample")}
          UNION ALL BY NAME {_duplicate_keys_query("count_taxon", "survey_counts", f"sample_url, {TAXON}")}
          UNION ALL BY NAME {_duplicate_keys_query("catalogue_taxon", "life_history", TAXON)})"""

UNMATCHED_SAMPLES = f"""
    SELECT source, campaignid, sample, count(*) AS n_rows,
           bool_or(sample_url IN (SELECT sample_url FROM survey_metadata)) AS url_known
    FROM (SELECT 'count' AS source, sample_url, campaignid, sample FROM count_uploads
          UNION ALL SELECT 'length', sample_url, campaignid, sample FROM length_uploads) u
    WHERE NOT EXISTS (FROM survey_metadata m WHERE {same("u", "m", "campaignid, sample")})
    GROUP BY source, campaignid, sample"""

ORPHAN_FACTS = f"""
    SELECT sample_url, {FACT_TOTALS}
    FROM {ALL_ROWS} ANTI JOIN survey_metadata USING (sample_url) GROUP BY sample_url"""


def _flag_row_counts_query(source: str, fact_table: str) -> str:
    return f"""
        SELECT sample_url, '{source}' AS source, campaignid, successful_{source} AS flag,
               (SELECT count(*) FROM {fact_table} f WHERE f.sample_url = s.sample_url) AS n_rows
        FROM {SAMPLES} s"""


SUCCESS_FLAG_CONFLICTS = f"""
    SELECT *, if(n_rows = 0, 'no_data', 'unexpected_data') AS conflict
    FROM ({_flag_row_counts_query("count", "survey_counts")}
          UNION ALL {_flag_row_counts_query("length", "survey_lengths")})
    WHERE (flag = 'TRUE' AND n_rows = 0) OR (flag IS DISTINCT FROM 'TRUE' AND n_rows > 0)"""
