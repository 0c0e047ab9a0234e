"""Reference SQL for the expected results of the upload streams after all rows are processed."""

from shoalmark.plans.common_sql import (
    IS_MEASURED,
    SIGHTING,
    TAXON,
    oversize,
    same,
    count_if,
    total,
)

_SAMPLE_IS_KNOWN = (
    f"EXISTS (FROM survey_metadata m WHERE {same('u', 'm', 'campaignid, sample')})"
)
_TAXON_IS_KNOWN = f"EXISTS (FROM life_history h WHERE {same('u', 'h', TAXON)})"
_UTC_TIME = "make_timestamp(epoch_us(uploaded_at))"

STREAM_COUNT_INGEST = f"""
    SELECT upload_id, verdict, count(*) AS n_rows, {total("count")} AS individuals
    FROM (SELECT *, CASE WHEN NOT {_SAMPLE_IS_KNOWN} THEN 'unknown_sample'
                         WHEN NOT {_TAXON_IS_KNOWN} THEN 'unknown_taxon'
                         ELSE 'accepted' END AS verdict
          FROM (SELECT DISTINCT * FROM count_uploads) u)
    GROUP BY 1, 2"""

STREAM_OVERSIZE_ALERTS = f"""
    SELECT upload_id, {_UTC_TIME} AS uploaded_at, sample_url, {SIGHTING},
           number, length_mm, length_max_mm
    FROM {oversize("length_uploads")}"""

STREAM_DAILY_UPLOAD_QUALITY = f"""
    SELECT {_UTC_TIME}::DATE AS upload_day, count(*) AS n_rows, {total("number")} AS individuals,
           {count_if(f"NOT {IS_MEASURED}")} AS unmeasured_rows,
           {count_if("NOT is_known")} AS unmatched_rows
    FROM (SELECT *, {_SAMPLE_IS_KNOWN} AS is_known FROM length_uploads u)
    GROUP BY 1"""

STREAM_UNKNOWN_TAXA = f"""
    SELECT {TAXON}, min({_UTC_TIME}) AS first_seen, max({_UTC_TIME}) AS last_seen,
           first(upload_id ORDER BY uploaded_at, upload_id) AS first_upload_id,
           count(DISTINCT [campaignid]) AS campaigns, count(*) AS n_rows
    FROM count_uploads u WHERE NOT {_TAXON_IS_KNOWN} GROUP BY {TAXON}"""

STREAM_UPLOAD_RECONCILIATION = f"""
    SELECT coalesce(c.upload_id, l.upload_id) AS upload_id,
           {count_if("maxn = fish")} AS agreeing, {count_if("maxn <> fish")} AS differing,
           {count_if("fish IS NULL")} AS count_only, {count_if("maxn IS NULL")} AS length_only
    FROM (SELECT upload_id, sample_url, {TAXON}, max(coalesce(count, 0)) AS maxn
          FROM count_uploads GROUP BY ALL) c
    FULL JOIN (SELECT upload_id, sample_url, {TAXON}, {total("number")} AS fish
               FROM length_uploads GROUP BY ALL) l
    ON {same("c", "l", f"upload_id, sample_url, {TAXON}")}
    GROUP BY 1"""
