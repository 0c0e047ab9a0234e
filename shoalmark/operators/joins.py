"""Null-safe joins and related helpers.

A taxon with a null species or a sample with a null name must still match, so survey tables are
joined null-safely. A null-safe join also gets its own exchange on both sides, even after an
aggregation on the same keys, which is the plan shape adaptive query execution needs to split
skewed keys. No broadcast hints are used: Spark broadcasts a side if its measured size is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
)

from shoalmark.cluster.tiles import get_shuffle_partitions

_REPEATS_PER_CHUNK = 1024


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join null-safely on ``keys``, keeping one copy of each join key column.

    ``how`` is 'inner', 'left', 'full', 'semi' or 'anti'.
    """
    if not keys:
        raise ValueError("A join needs at least one key.")
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, salt: Column
) -> DataFrame:
    """Run a salted ``join_on`` for keys known to be skewed; ``how`` is 'inner' or 'left'.

    Each key's rows are distributed by ``salt``, and ``lookup`` rows are replicated only for the
    salt values that occur with their key. ``rows`` is read twice, so it should be materialised.
    """
    rows = rows.withColumn("_salt", salt)
    salted_lookup = join_on(
        rows.select(*keys, "_salt").distinct(), lookup, keys, "inner"
    )
    return join_on(rows, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def natural_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join null-safely on all columns common to both tables."""
    return join_on(
        left, right, [name for name in left.columns if name in right.columns], how
    )


def with_match(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose keys occur in ``lookup`` (semi join)."""
    return join_on(rows, lookup.select(*keys).distinct(), keys, "semi")


def without_match(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose keys do not occur in ``lookup`` (anti join)."""
    return join_on(rows, lookup.select(*keys).distinct(), keys, "anti")


def mark_match(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the row's keys occur in ``lookup``."""
    lookup_keys = lookup.select(*keys).distinct().withColumn(name, lit(True))
    return join_on(rows, lookup_keys, keys, "left").withColumn(
        name, col(name).isNotNull()
    )


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls.

    Aggregating a union combines several tables in one shuffle, with map-side partial aggregation,
    whereas outer joins would need several shuffles.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``union_tables`` with a leading column ``label_col`` naming each row's source table."""
    return union_tables(
        *(df.select(lit(name).alias(label_col), "*") for name, df in tables.items())
    )


def repeat_rows(rows: DataFrame, repeat_count: Column) -> DataFrame:
    """Repeat each row ``repeat_count`` times.

    The rare rows with very large repeat counts are split into chunks and repartitioned before
    they are exploded. All other rows are exploded without a shuffle.
    """

    def explode_repeats(df: DataFrame, repeats: Column) -> DataFrame:
        return df.withColumn(
            "_copy", explode(array_repeat(lit(0), repeats.cast("int")))
        )

    chunks = (
        rows.filter(repeat_count > _REPEATS_PER_CHUNK)
        .withColumn(
            "_left", explode(sequence(repeat_count, lit(1), lit(-_REPEATS_PER_CHUNK)))
        )
        .repartition(get_shuffle_partitions(rows))
    )
    skewed_rows = explode_repeats(chunks, least("_left", lit(_REPEATS_PER_CHUNK))).drop(
        "_left"
    )
    regular_rows = explode_repeats(
        rows.filter(repeat_count <= _REPEATS_PER_CHUNK), repeat_count
    )
    return regular_rows.unionByName(skewed_rows).drop("_copy")
