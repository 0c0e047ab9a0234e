"""The tables that make up a fish survey and their key columns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

TAXON_KEY = ("family", "genus", "species")

# A sample has a URL (``sample_url``) and a name. Unlike the URL, the name is entered
# manually, so it may be null and is not guaranteed to be unique.
SAMPLE_NAME_KEY = ("campaignid", "sample")

# Counts and lengths are compared by sample name and taxon.
SIGHTING_KEY = (*SAMPLE_NAME_KEY, *TAXON_KEY)


class Survey(NamedTuple):
    """The three raw tables of one or more campaigns."""

    metadata: DataFrame
    counts: DataFrame
    lengths: DataFrame

    def of_synthesis(self, synthesis_id: str) -> Survey:
        """Return a survey with each table filtered to the given synthesis ID."""
        return Survey(*(df.filter(col("synthesis_id") == synthesis_id) for df in self))
