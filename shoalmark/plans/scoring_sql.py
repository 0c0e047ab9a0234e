"""Reference SQL for the scoring jobs."""

from shoalmark.plans.common_sql import (
    CARNIVORES,
    FULLY_SUCCESSFUL,
    IS_MEASURED,
    MEETS_STANDARD,
    SIGHTING,
    TAXON,
    with_sample_keys,
    oversize,
    percent,
    pooled_lengths,
    same,
    strict_sum,
    count_if,
    total,
)

SCORES = (
    "metadata_format",
    "metadata_matches_count",
    "metadata_matches_length",
    "count_matches_schema",
    "count_vs_length",
    "count_less_length",
    "count_greater_length",
    "count_less_length_large_bodied_carnivores",
    "count_greater_length_large_bodied_carnivores",
    "length_greater_maximum_size",
)


def _match_percentage_sql(
    table: str, lookup: str, campaign_key: str, columns: str, join_key: str
) -> str:
    return f"""(
        SELECT {campaign_key}, {percent(count_if("found"), "count(*)")} AS score
        FROM (SELECT *, EXISTS (FROM {lookup} k WHERE {same("d", "k", join_key)}) AS found
              FROM (SELECT DISTINCT {campaign_key}, {columns} FROM {table}) d)
        GROUP BY {campaign_key})"""


def _masked_ratio_sql(
    numerator_sql: str,
    denominator_sql: str,
    campaign_key: str,
    part: str = "coalesce(part, 0)",
) -> str:
    return f"""(
        SELECT w.*, coalesce(part, 0) AS offences,
               CASE WHEN never_uploaded IS NOT TRUE THEN {percent(part, "whole")} END AS score
        FROM ({denominator_sql} GROUP BY {campaign_key}) w
        LEFT JOIN ({numerator_sql} GROUP BY {campaign_key}) p ON {same("w", "p", campaign_key)}
        LEFT JOIN uploaded u ON {same("w", "u", campaign_key)})"""


def _gap_score_sql(difference: str, campaign_key: str, where: str = "true") -> str:
    return _masked_ratio_sql(
        f"""SELECT {campaign_key}, sum({difference}) AS part FROM paired r
            WHERE {FULLY_SUCCESSFUL} AND {difference} > 0 AND {where}""",
        f"SELECT {campaign_key}, {strict_sum('count')} AS whole FROM counts r WHERE {where}",
        campaign_key,
    )


def _pass_rate_sql(error_condition: str, campaign_key: str) -> str:
    return _masked_ratio_sql(
        f"""SELECT {campaign_key}, count(*) AS part FROM paired r
            WHERE successful_length = 'TRUE' AND {error_condition}""",
        f"SELECT {campaign_key}, count(*) AS whole FROM counts",
        campaign_key,
        part="whole - coalesce(part, 0)",
    )


def _score_ctes_sql(metadata: str, counts: str, lengths: str, scope: str = "") -> str:
    """Build a WITH clause with one CTE per score. The fact tables must include sample keys."""
    campaign_key = f"{scope}campaignid"
    metadata_join_key = f"{scope}sample_url, campaignid, sample"
    sample_key = f"{campaign_key}, sample"
    sighting_key = scope + SIGHTING
    is_carnivore = f"EXISTS (FROM {CARNIVORES} k WHERE {same('r', 'k', TAXON)})"
    has_no_matching_total = (
        f"NOT EXISTS (FROM all_totals v WHERE {same('r', 'v', scope + 'count')})"
    )
    surplus = "number_length - count"
    shortfall = "count - number_length"
    return f"""
    WITH metadata AS (FROM {metadata}), counts AS (FROM {counts}), lengths AS (FROM {lengths}),
    uploaded AS (
        SELECT {campaign_key}, bool_and(successful_length IS NOT DISTINCT FROM 'No') AS never_uploaded
        FROM metadata GROUP BY ALL),
    paired AS (
        SELECT c.*, t.stereo_maxn, t.number_length, m.successful_count, m.successful_length
        FROM counts c
        JOIN metadata m ON {same("c", "m", metadata_join_key)}
        LEFT JOIN {pooled_lengths("lengths", sighting_key)} t ON {same("c", "t", sighting_key)}),
    all_totals AS (
        SELECT {scope}stereo_maxn AS count FROM paired WHERE successful_length = 'TRUE'
        UNION
        SELECT {scope}NULL FROM metadata m
        WHERE successful_length = 'TRUE'
          AND NOT EXISTS (FROM counts c WHERE {same("c", "m", metadata_join_key)})),
    metadata_format AS (
        SELECT {campaign_key}, {percent(count_if(MEETS_STANDARD), "count(*)")} AS score
        FROM metadata GROUP BY {campaign_key}),
    metadata_matches_count AS {_match_percentage_sql("counts", "metadata", campaign_key, "sample", sample_key)},
    metadata_matches_length AS {_match_percentage_sql("lengths", "metadata", campaign_key, "sample", sample_key)},
    count_matches_schema AS {_match_percentage_sql("counts", "life_history", campaign_key, TAXON, TAXON)},
    count_vs_length AS {_pass_rate_sql(has_no_matching_total, campaign_key)},
    count_less_length AS {_gap_score_sql(surplus, campaign_key)},
    count_greater_length AS {_gap_score_sql(shortfall, campaign_key)},
    count_less_length_large_bodied_carnivores AS {_gap_score_sql(surplus, campaign_key, is_carnivore)},
    count_greater_length_large_bodied_carnivores AS {_gap_score_sql(shortfall, campaign_key, is_carnivore)},
    length_greater_maximum_size AS (
        SELECT w.*, {percent("coalesce(part, 0)", "whole")} AS score
        FROM (SELECT {campaign_key}, {strict_sum("number")} AS whole
              FROM lengths GROUP BY {campaign_key}) w
        LEFT JOIN (SELECT {campaign_key}, sum(number) AS part
                   FROM {oversize("lengths")} GROUP BY ALL) p ON {same("w", "p", campaign_key)})
    """


def scorecard_sql(metadata: str, counts: str, lengths: str, scope: str = "") -> str:
    """Build a query with one column per score. Fact subqueries may use the ``metadata`` CTE."""
    campaign_key = f"{scope}campaignid"
    columns = ", ".join(f"{score}.score AS {score}" for score in SCORES)
    joins = " ".join(
        f"LEFT JOIN {score} ON {same('c', score, campaign_key)}" for score in SCORES
    )
    return f"""{_score_ctes_sql(metadata, counts, lengths, scope)}
        SELECT c.*, {columns} FROM (SELECT DISTINCT {campaign_key} FROM metadata) c {joins}"""


def latest_upload_sql(uploads: str) -> str:
    """Build a subquery that selects all rows of each sample's latest upload."""
    return f"""(FROM {uploads} QUALIFY rank() OVER (
        PARTITION BY sample_url ORDER BY uploaded_at DESC, upload_id DESC) = 1)"""


def _join_synthesis_metadata_sql(facts: str) -> str:
    return f"""(SELECT f.*, m.campaignid, m.sample
        FROM {facts} f LEFT JOIN survey_metadata m USING (sample_url, synthesis_id))"""


def _latest_upload_with_metadata_sql(uploads: str) -> str:
    return f"""(SELECT u.* FROM {latest_upload_sql(uploads)} u
        LEFT JOIN survey_metadata m ON {same("u", "m", "sample_url, campaignid, sample")})"""


_ARCHIVE_TABLES = (
    "survey_metadata",
    with_sample_keys("survey_counts"),
    with_sample_keys("survey_lengths"),
)


def _score_sql(name: str) -> str:
    return f"{_score_ctes_sql(*_ARCHIVE_TABLES)} SELECT campaignid, score AS {name} FROM {name}"


def _archive_and_upload_score_sql(name: str) -> str:
    upload_ctes = _score_ctes_sql("survey_metadata", "count_uploads", "length_uploads")
    return f"""
        SELECT 'archive' AS source, * FROM ({_score_sql(name)})
        UNION ALL
        SELECT 'upload', * FROM ({upload_ctes} SELECT campaignid, score FROM {name})"""


CAMPAIGN_SCORECARD = scorecard_sql(*_ARCHIVE_TABLES)
UPLOAD_SCORECARD = scorecard_sql(
    "survey_metadata",
    _latest_upload_with_metadata_sql("count_uploads"),
    _latest_upload_with_metadata_sql("length_uploads"),
)
SYNTHESIS_TO_SCORECARD = scorecard_sql(
    "survey_metadata",
    _join_synthesis_metadata_sql("survey_counts"),
    _join_synthesis_metadata_sql("survey_lengths"),
    scope="synthesis_id, ",
)

METADATA_FORMAT = _score_sql("metadata_format")
METADATA_MATCHES_COUNT = _archive_and_upload_score_sql("metadata_matches_count")
METADATA_MATCHES_LENGTH = _archive_and_upload_score_sql("metadata_matches_length")
COUNT_MATCHES_SCHEMA = _score_sql("count_matches_schema")
COUNT_VS_LENGTH = _score_sql("count_vs_length")
COUNT_LESS_LENGTH = _score_sql("count_less_length")
COUNT_GREATER_LENGTH = _score_sql("count_greater_length")
COUNT_LESS_LENGTH_LARGE_BODIED_CARNIVORES = _score_sql(
    "count_less_length_large_bodied_carnivores"
)
COUNT_GREATER_LENGTH_LARGE_BODIED_CARNIVORES = _score_sql(
    "count_greater_length_large_bodied_carnivores"
)
LENGTH_GREATER_MAXIMUM_SIZE = _score_sql("length_greater_maximum_size")

COUNT_VS_LENGTH_BY_ROW = f"""{_score_ctes_sql(*_ARCHIVE_TABLES)}
    SELECT campaignid, whole AS count_rows, offences AS errors, score
    FROM {_pass_rate_sql("count IS DISTINCT FROM stereo_maxn", "campaignid")}"""

LENGTH_GAPS_WITH_UNMATCHED = f"""{_score_ctes_sql(*_ARCHIVE_TABLES)},
    measured AS (
        SELECT {SIGHTING}, {strict_sum("number")} AS fish, true AS has_rows
        FROM lengths WHERE {IS_MEASURED} GROUP BY {SIGHTING}),
    gaps AS (
        SELECT c.campaignid, c.sample, if(has_rows, fish, 0) - count AS gap
        FROM counts c LEFT JOIN measured t ON {same("c", "t", SIGHTING)}
        UNION ALL
        SELECT campaignid, sample, fish FROM measured t
        WHERE NOT EXISTS (FROM counts c WHERE {same("c", "t", SIGHTING)})),
    sums AS (
        SELECT g.campaignid,
               {total("greatest(gap, 0)")} AS surplus, {total("greatest(-gap, 0)")} AS shortfall
        FROM gaps g JOIN metadata m ON {same("g", "m", "campaignid, sample")}
        WHERE {FULLY_SUCCESSFUL} GROUP BY ALL)
    SELECT w.campaignid,
           if(never_uploaded, NULL, {percent("coalesce(surplus, 0)", "whole")}) AS surplus_pct,
           if(never_uploaded, NULL, {percent("coalesce(shortfall, 0)", "whole")}) AS shortfall_pct
    FROM (SELECT campaignid, {strict_sum("count")} AS whole FROM counts GROUP BY campaignid) w
    LEFT JOIN sums s ON {same("w", "s", "campaignid")}
    LEFT JOIN uploaded u ON {same("w", "u", "campaignid")}"""
