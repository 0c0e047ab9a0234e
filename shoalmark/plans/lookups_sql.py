"""SQL equivalents of the lookup queries."""

from shoalmark.plans.common_sql import (
    RULE_VIOLATIONS,
    CARNIVORES,
    IS_MEASURED,
    MEETS_STANDARD,
    SCIENTIFIC_NAME,
    SIZE_LIMITS,
    STATUSES,
    TAXON,
    cleaned_metadata,
    with_sample_keys,
    nan_to_null,
    percent,
    pooled_lengths,
    same,
    strict_sum,
    count_if,
)

_CLEAN_METADATA = cleaned_metadata("survey_metadata")
_LENGTHS = (
    f"(SELECT * REPLACE ({nan_to_null('length_mm')} AS length_mm) FROM survey_lengths)"
)
_STATUS_ROWS = "SELECT sample_url, campaignid, status FROM survey_metadata"

SAMPLE_DIRECTORY = "SELECT sample_url, campaignid, sample FROM survey_metadata"
SAMPLE_POSITIONS = (
    f"SELECT sample_url, latitude_dd, longitude_dd FROM {_CLEAN_METADATA}"
)
DEPTHS_AND_OBSERVERS = f"SELECT sample_url, depth_m, observer_count, observer_length FROM {_CLEAN_METADATA}"
STATUSES_IN_USE = "SELECT DISTINCT status FROM survey_metadata"
STANDARD_STATUSES = f"{_STATUS_ROWS} WHERE status IN ({STATUSES})"
NONSTANDARD_STATUSES = (
    f"{_STATUS_ROWS} WHERE status IS NULL OR status NOT IN ({STATUSES})"
)

UNATTRIBUTED_SAMPLES = f"""
    SELECT sample_url, campaignid, observer_count, observer_length FROM survey_metadata
    WHERE {RULE_VIOLATIONS["count_observer"]} OR {RULE_VIOLATIONS["length_observer"]}"""

PASS_FAIL_TABLE = f"""
    SELECT campaignid, {count_if(f"NOT {MEETS_STANDARD}")} AS failed, {count_if(MEETS_STANDARD)} AS passed
    FROM survey_metadata GROUP BY campaignid"""

COUNTED_TAXA = f"SELECT DISTINCT {TAXON} FROM survey_counts"
NAMED_COUNTS = (
    f"SELECT sample_url, {SCIENTIFIC_NAME} AS scientific, count FROM survey_counts"
)

COUNT_LABELS = """
    SELECT sample_url, caab_code::VARCHAR AS caab_code_label, count::VARCHAR AS count_label
    FROM survey_counts"""

COUNTS_WITHOUT_GAPS = (
    "SELECT * REPLACE (coalesce(count, 0) AS count) FROM survey_counts"
)
SCHOOLS = "SELECT * FROM survey_counts WHERE count > 20"
COUNTS_WITH_SAMPLE_NAMES = f"SELECT * FROM {with_sample_keys('survey_counts')}"

CARNIVORE_COUNTS = f"""
    SELECT * FROM survey_counts c
    WHERE EXISTS (FROM {CARNIVORES} k WHERE {same("c", "k", TAXON)})"""

UNCATALOGUED_COUNTS = f"""
    SELECT * FROM survey_counts c
    WHERE NOT EXISTS (FROM life_history k WHERE {same("c", "k", TAXON)})"""

COUNTS_MATCHING_NO_TOTAL = f"""
    SELECT * FROM survey_counts
    WHERE NOT EXISTS (FROM {pooled_lengths(with_sample_keys("survey_lengths"))}
                      WHERE stereo_maxn IS NOT DISTINCT FROM count)"""

TAXON_COUNT_SUMMARY = f"""
    SELECT {TAXON}, count(*) AS n_rows, max(count) AS greatest_count,
           {strict_sum("count")} AS total_count
    FROM survey_counts GROUP BY {TAXON}"""

COUNT_ROWS_PER_SAMPLE = (
    "SELECT sample_url, count(*) AS n_rows FROM survey_counts GROUP BY 1"
)

FISH_PER_SAMPLE = f"""
    SELECT sample_url, {strict_sum("count")} AS total_count FROM survey_counts GROUP BY 1"""

TAXA_PER_CAMPAIGN = f"""
    SELECT campaignid, count(DISTINCT [{TAXON}]) AS taxa FROM {with_sample_keys("survey_counts")} GROUP BY 1"""

ROWS_PER_TAXON = f"""
    SELECT {TAXON}, nullif({count_if("is_count")}, 0) AS count_rows,
           nullif({count_if("NOT is_count")}, 0) AS length_rows
    FROM (SELECT {TAXON}, true AS is_count FROM survey_counts
          UNION ALL SELECT {TAXON}, false FROM survey_lengths)
    GROUP BY {TAXON}"""

LENGTHS_WITHOUT_DISPLAY_NAMES = f"SELECT * EXCLUDE (scientific_name) FROM {_LENGTHS}"

LENGTHS_IN_CENTIMETRES = f"""
    SELECT * REPLACE ({SCIENTIFIC_NAME} AS scientific_name), length_mm / 10 AS length_cm
    FROM {_LENGTHS}"""

UNMEASURED_FISH = (
    f"SELECT sample_url, {TAXON}, number FROM {_LENGTHS} WHERE length_mm IS NULL"
)

LENGTH_ROW_KINDS = f"""
    SELECT sample_url, {TAXON}, length_mm,
           if(length_mm IS NULL, '3d_point', if(length_mm > 0, 'measurement', 'impossible')) AS kind
    FROM {_LENGTHS}"""

MEASURED_SHARE_PER_SAMPLE = f"""
    SELECT sample_url, {percent(count_if(IS_MEASURED), "count(*)")} AS measured_pct
    FROM survey_lengths GROUP BY sample_url"""

LENGTHS_WITH_MAXIMUM_SIZES = f"""
    SELECT l.* EXCLUDE (scientific_name), length_max_cm
    FROM {_LENGTHS} l LEFT JOIN {SIZE_LIMITS} s ON {same("l", "s", f"{TAXON}, caab_code")}"""

GROWTH_LEFT = f"""
    SELECT sample_url, {TAXON}, length_mm, length_max_cm * 10 - length_mm AS growth_left_mm
    FROM ({LENGTHS_WITH_MAXIMUM_SIZES})"""

COUNTS_WITH_CATALOGUE_CODES = f"""
    SELECT sample_url, {TAXON}, caab_code,
           (SELECT min(s.caab_code) FROM {SIZE_LIMITS} s WHERE {same("c", "s", TAXON)})
               AS catalogue_code
    FROM survey_counts c"""
