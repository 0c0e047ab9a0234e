"""Reference SQL for the catalogue jobs."""

import string

from shoalmark.plans.common_sql import (
    CARNIVORES,
    SAMPLES,
    SIGHTING,
    SIZE_LIMITS,
    TAXON,
    with_sample_keys,
    nan_to_null,
    oversize,
    percent,
    same,
    count_if,
    total,
)

LARGE_BODIED_CARNIVORES = f"SELECT * FROM {CARNIVORES}"

UNMATCHED_TAXA = f"""
    SELECT campaignid, {TAXON}, count(DISTINCT sample_url) AS samples
    FROM {with_sample_keys("survey_counts")} c
    WHERE NOT EXISTS (FROM life_history h WHERE {same("c", "h", TAXON)})
    GROUP BY ALL"""

TAXON_CODE_MISMATCHES = f"""
    SELECT l.family, l.genus, l.species, l.caab_code, expected_code, count(*) AS n_rows,
           {count_if(f"{nan_to_null('length_mm')} > limit_mm")} AS hidden_oversize_rows
    FROM survey_lengths l
    JOIN (SELECT {TAXON}, min(caab_code) AS expected_code, max(length_max_mm) AS limit_mm
          FROM {SIZE_LIMITS} GROUP BY ALL) t ON {same("l", "t", TAXON)}
    WHERE NOT EXISTS (FROM {SIZE_LIMITS} s WHERE {same("l", "s", f"{TAXON}, caab_code")})
    GROUP BY 1, 2, 3, 4, 5"""

OVERSIZE_LENGTHS = f"""
    SELECT sample_url, {SIGHTING}, number, length_mm, length_max_mm
    FROM {oversize(with_sample_keys("survey_lengths"))}"""

OVERSIZE_BY_TAXON = f"""
    SELECT l.family, l.genus, l.species, limit_mm,
           {total("number")} AS measured,
           {total("if(length_mm > limit_mm, number, 0)")} AS oversize,
           {percent("oversize", "measured")} AS oversize_pct,
           max(length_mm) AS longest_mm,
           count(DISTINCT campaignid) FILTER (length_mm > limit_mm) AS campaigns
    FROM survey_lengths l
    JOIN (SELECT {TAXON}, max(length_max_cm) * 10 AS limit_mm
          FROM life_history WHERE isfinite(length_max_cm) GROUP BY ALL) t ON {same("l", "t", TAXON)}
    LEFT JOIN {SAMPLES} USING (sample_url)
    WHERE isfinite(length_mm) AND number > 0
    GROUP BY 1, 2, 3, 4 HAVING max(length_mm) > limit_mm"""


def _normalise_name_sql(name: str) -> str:
    uppercase = string.ascii_uppercase
    lowercase = string.ascii_lowercase
    return f"translate({name}, '{uppercase} ' || chr(160), '{lowercase}')"


# DuckDB computes edit distance over bytes, so first encode each character of both names as a byte.
_EDIT_DISTANCE = """levenshtein(
    array_to_string([chr(list_position(letters, c)) FOR c IN split(name, '')], ''),
    array_to_string([chr(list_position(letters, c)) FOR c IN split(known_name, '')], ''))"""

TAXON_HARMONISATION = f"""
    WITH facts AS (
        SELECT 'count' AS source, {TAXON}, caab_code, count AS fish FROM survey_counts
        UNION ALL SELECT 'length', {TAXON}, caab_code, number FROM survey_lengths),
    seen AS (SELECT DISTINCT {TAXON}, caab_code, genus || ' ' || species AS name FROM facts),
    known AS (
        SELECT *, [{TAXON}] AS taxon, genus || ' ' || species AS known_name FROM {SIZE_LIMITS}),
    relatives AS (
        SELECT s.*, taxon, known_name, list_distinct(split(name || known_name, '')) AS letters
        FROM seen s JOIN known k ON {same("s", "k", "family")}
        WHERE abs(length(name) - length(known_name)) <= 2
          AND NOT EXISTS (FROM known e WHERE {same("s", "e", TAXON)})),
    found AS (
        SELECT s.*, 1 AS turn, taxon FROM seen s JOIN known k ON {same("s", "k", TAXON)}
        UNION SELECT s.*, 2, taxon FROM seen s JOIN known k
            ON {_normalise_name_sql("s.genus")} = {_normalise_name_sql("k.genus")}
            AND {_normalise_name_sql("s.species")} = {_normalise_name_sql("k.species")}
        UNION SELECT s.*, 3, taxon FROM seen s JOIN known k ON s.caab_code = k.caab_code
        UNION (
            SELECT {TAXON}, caab_code, name, 4, taxon
            FROM (SELECT *, {_EDIT_DISTANCE} AS edits FROM relatives)
            QUALIFY edits <= least(2, min(edits) OVER (PARTITION BY {TAXON})))),
    sole AS (
        SELECT {TAXON}, caab_code, turn, any_value(taxon) AS taxon
        FROM found GROUP BY ALL HAVING count(*) = 1),
    repairs AS (
        SELECT {TAXON}, caab_code, min(turn) AS turn, arg_min(taxon, turn) AS taxon
        FROM sole GROUP BY ALL),
    repaired AS (
        SELECT f.*, coalesce(['exact', 'name', 'code', 'spelling'][turn], 'unresolved') AS rule,
               coalesce(taxon, [f.family, f.genus, f.species]) AS taxon
        FROM facts f LEFT JOIN repairs r ON {same("f", "r", f"{TAXON}, caab_code")})
    SELECT source, {TAXON}, rule,
           taxon[1] AS new_family, taxon[2] AS new_genus, taxon[3] AS new_species,
           count(*) AS n_rows, {total("fish")} AS individuals
    FROM repaired GROUP BY ALL"""
