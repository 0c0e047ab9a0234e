"""Reference SQL for the length jobs that have exact, deterministic results."""

from shoalmark.plans.common_sql import (
    CARNIVORES,
    COUNTED_SAMPLES,
    MAXN,
    SAMPLES,
    TAXON,
    is_oversize,
    percent,
    same,
    total,
)

LENGTH_HISTOGRAMS_BY_TAXON = f"""
    WITH scaled AS (
        SELECT *, min(length_mm) OVER taxon AS lo, (max(length_mm) OVER taxon - lo) / 19 AS width
        FROM survey_lengths WHERE isfinite(length_mm) WINDOW taxon AS (PARTITION BY {TAXON})),
    binned AS (
        SELECT {TAXON}, lo, width, if(width = 0, 0, ceil((length_mm - lo) / width - 0.5)) AS bin,
               1 AS n, number
        FROM scaled
        UNION ALL
        SELECT *, unnest(range(if(width = 0, 1, 20))), 0, 0
        FROM (SELECT DISTINCT {TAXON}, lo, width FROM scaled))
    SELECT {TAXON}, bin::INT AS bin, lo + bin * width AS centre_mm,
           {total("n")} AS n_rows, {total("number")} AS individuals
    FROM binned GROUP BY 1, 2, 3, 4, 5"""

CARNIVORE_MATURITY = f"""
    SELECT campaignid, status, {total("number")} AS individuals,
           {percent("sum(if(length_mm >= maturity_mm, number, 0))", "sum(number)")} AS mature_pct,
           sum(length_mm * number) / sum(number) AS mean_length_mm
    FROM survey_lengths l
    JOIN (SELECT {TAXON}, min(fb_length_at_maturity_cm) * 10 AS maturity_mm
          FROM {CARNIVORES} GROUP BY ALL) t ON {same("l", "t", TAXON)}
    JOIN {SAMPLES} USING (sample_url)
    WHERE isfinite(length_mm) AND length_mm > 0 AND number > 0 AND successful_length = 'TRUE'
    GROUP BY 1, 2"""

LENGTH_OUTLIER_TRIMMING = f"""
    WITH RECURSIVE used AS (
        SELECT {TAXON}, length_mm, count(*) OVER (PARTITION BY {TAXON}) AS all_rows
        FROM survey_lengths WHERE isfinite(length_mm) AND length_mm > 0),
    remaining AS (
        SELECT *, false AS is_final FROM used
        UNION ALL
        SELECT {TAXON}, length_mm, all_rows, bool_and(stays) OVER (PARTITION BY {TAXON})
        FROM (SELECT *, min(length_mm) OVER taxon = max(length_mm) OVER taxon
                        OR abs(ln(length_mm) - avg(ln(length_mm)) OVER taxon)
                           <= 3 * stddev_samp(ln(length_mm)) OVER taxon AS stays
              FROM remaining WHERE NOT is_final WINDOW taxon AS (PARTITION BY {TAXON}))
        QUALIFY stays)
    SELECT {TAXON}, count(*) AS kept_rows, all_rows - count(*) AS removed_rows,
           min(length_mm) AS min_kept_mm, max(length_mm) AS max_kept_mm
    FROM remaining WHERE is_final GROUP BY {TAXON}, all_rows"""

SAMPLE_BIOMASS = f"""
    WITH fish AS (
        SELECT l.*, m.campaignid, m.sample_url IS NOT NULL AS is_known,
               number * 0.01 * pow(length_mm / 10, 3) AS grams
        FROM survey_lengths l LEFT JOIN {SAMPLES} m ON l.sample_url = m.sample_url
        WHERE isfinite(length_mm) AND length_mm > 0 AND number > 0 AND NOT {is_oversize("l")}),
    sized AS (
        SELECT x.*,
            (SELECT sum(grams) / sum(number) FROM fish f
             WHERE {same("f", "x", f"sample_url, {TAXON}")}) AS own,
            (SELECT sum(grams) / sum(number) FROM fish f
             WHERE is_known AND {same("f", "x", f"campaignid, {TAXON}")}) AS nearby,
            (SELECT sum(grams) / sum(number) FROM fish f WHERE {same("f", "x", TAXON)}) AS anywhere,
            EXISTS (FROM {CARNIVORES} c WHERE {same("c", "x", TAXON)}) AS is_carnivore
        FROM (FROM {COUNTED_SAMPLES} LEFT JOIN {MAXN} USING (sample_url)) x),
    weighed AS (SELECT *, maxn * coalesce(own, nearby, anywhere) / 1000 AS kg FROM sized)
    SELECT sample_url, campaignid, status,
           coalesce(sum(kg), 0) AS biomass_kg,
           coalesce(sum(kg) FILTER (is_carnivore), 0) AS carnivore_kg,
           {total("if(own IS NULL AND anywhere IS NOT NULL, maxn, 0)")} AS borrowed_fish,
           {total("if(anywhere IS NULL, maxn, 0)")} AS unsized_fish
    FROM weighed GROUP BY ALL"""
