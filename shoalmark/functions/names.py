"""Column expressions for building and matching scientific names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit

# Placeholder for a missing genus or species in a scientific name.
MISSING_PART = "NA"


def scientific_name() -> Column:
    """Concatenate genus and species with a space. Never returns null."""
    parts = [coalesce(part, lit(MISSING_PART)) for part in ("genus", "species")]
    return concat_ws(" ", *parts)


def has_scientific_name(names: Sequence[str] | str) -> Column:
    """Check whether a row's scientific name is in ``names``.

    The ``genus`` filter is logically redundant, but enables Parquet predicate pushdown.
    """
    names = [names] if isinstance(names, str) else list(names)
    genera = {name[:i] for name in names for i, char in enumerate(name) if char == " "}
    genus_matches = col("genus").isin(sorted(genera))
    if MISSING_PART in genera:
        genus_matches |= col("genus").isNull()
    return genus_matches & scientific_name().isin(names)


def is_species(genus: str, species: str) -> Column:
    """Check whether a row has exactly this genus and species, regardless of family."""
    return (col("genus") == genus) & (col("species") == species)
