"""Harmonise the taxon names in count and length records against the species catalogue.

Matching rules are evaluated once per distinct name and code, which are few relative to the fact
rows. The resulting lookup table is applied in a single join that preserves the row count.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, translate, when

from shoalmark.cluster.scratch import stage
from shoalmark.functions.missing import sum_or_zero
from shoalmark.functions.names import scientific_name
from shoalmark.functions.numbers import parse_code
from shoalmark.operators.joins import join_on, union_tables
from shoalmark.operators.name_matching import fuzzy_join_names
from shoalmark.survey import TAXON_KEY

RULES = ("exact", "name", "code", "spelling")
UNRESOLVED = "unresolved"

_RAW_TAXON_KEYS = (*TAXON_KEY, "caab_code")


def _normalised_names() -> dict[str, Column]:
    """Return genus and species with A-Z lowercased and regular and no-break spaces removed."""
    source_chars = string.ascii_uppercase + " \N{NO-BREAK SPACE}"
    normalise = partial(
        translate, matching=source_chars, replace=string.ascii_lowercase
    )
    return {f"plain_{rank}": normalise(rank) for rank in TAXON_KEY[1:]}


def _unique_best_match(
    candidates: DataFrame, keys: Sequence[str], rule: str
) -> DataFrame:
    """Return each key's minimum-``distance`` ``taxon`` as column ``rule``, or null if taxa tie."""
    first = F.min(struct("distance", "taxon"))["taxon"]
    last = F.max(struct(-col("distance"), "taxon"))["taxon"]
    return candidates.groupBy(*keys).agg(
        when(first.eqNullSafe(last), first).alias(rule)
    )


def taxon_repairs(
    facts: Sequence[DataFrame], catalogue: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return the matching ``rule`` and ``repaired`` taxon for each taxon and code in the facts.

    The first rule that matches exactly one catalogue taxon is used: 'exact', an identical taxon;
    'name', the same genus and species ignoring case and spaces; 'code', the same catalogue code;
    'spelling', the closest scientific name in the same family within ``max_distance`` edits.
    If none applies, the rule is 'unresolved' and the taxon is unchanged.
    """
    normalised = _normalised_names()
    reference = catalogue.select(
        *TAXON_KEY, parse_code("caab_code").alias("caab_code")
    ).withColumns(
        {**normalised, "taxon": struct(*TAXON_KEY), "known_name": scientific_name()}
    )
    observed = (
        union_tables(*(df.select(*_RAW_TAXON_KEYS) for df in facts))
        .distinct()
        .withColumns(normalised)
    )
    for rule, keys in (
        ("exact", [*TAXON_KEY]),
        ("name", [*normalised]),
        ("code", ["caab_code"]),
    ):
        candidates = reference if rule == "exact" else reference.dropna(subset=keys)
        matches = _unique_best_match(
            candidates.withColumn("distance", lit(0)), keys, rule
        )
        observed = join_on(observed, matches, keys, "left")
    observed = stage(observed)

    unmatched = (
        observed.filter(coalesce(*RULES[:-1]).isNull()).select(*TAXON_KEY).distinct()
    )
    unmatched = unmatched.dropna(subset=TAXON_KEY[1:]).withColumn(
        "name", scientific_name()
    )
    reference_names = reference.dropna(subset=TAXON_KEY[1:]).select(
        "family", "known_name", "taxon"
    )
    fuzzy_matches = _unique_best_match(
        fuzzy_join_names(unmatched, reference_names, max_distance, ["family"]),
        TAXON_KEY,
        RULES[-1],
    )
    matched_rules = (when(col(rule).isNotNull(), rule) for rule in RULES)
    return stage(
        join_on(observed, fuzzy_matches, TAXON_KEY, "left").select(
            *_RAW_TAXON_KEYS,
            coalesce(*matched_rules, lit(UNRESOLVED)).alias("rule"),
            coalesce(*RULES, struct(*TAXON_KEY)).alias("repaired"),
        )
    )


def harmonise(facts: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply taxon repairs to every row, adding the ``original_`` taxon columns and the ``rule``."""
    lookup = repairs.select(
        *_RAW_TAXON_KEYS, struct("rule", "repaired").alias("_repair")
    )
    return (
        join_on(facts, lookup, _RAW_TAXON_KEYS, "left")
        .withColumns({f"original_{rank}": col(rank) for rank in TAXON_KEY})
        .withColumns({rank: col(f"_repair.repaired.{rank}") for rank in TAXON_KEY})
        .withColumn("rule", col("_repair.rule"))
        .drop("_repair")
    )


def repair_summary(harmonised: DataFrame, value_col: str) -> DataFrame:
    """Count rows and individuals in a harmonised table by original taxon, rule and new taxon."""
    return harmonised.groupBy(
        *(col(f"original_{rank}").alias(rank) for rank in TAXON_KEY),
        "rule",
        *(col(rank).alias(f"new_{rank}") for rank in TAXON_KEY),
    ).agg(count("*").alias("n_rows"), sum_or_zero(value_col).alias("individuals"))
