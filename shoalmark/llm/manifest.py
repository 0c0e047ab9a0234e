"""Merkle manifest of a corpus: a single root digest and an inclusion proof for each document.

Each source has a Merkle tree over its documents, and an upper tree combines the sources' subroots
into the root. Given a trusted root, any document can be verified independently from its proof.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from shoalmark.cluster.scratch import stage, staged
from shoalmark.llm.merkle_tree import (
    PROOF,
    ROOT,
    STRIDE,
    UPPER_BASE,
    MerkleForest,
    compute_root_from_proof,
    node_number,
)
from shoalmark.operators.joins import join_on, union_tables, without_match
from shoalmark.operators.ranking import with_row_numbers

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Return a row's SHA-256, encoding each value as '<byte length>:<text>', or '-' if null."""
    values = (col(name).cast("string") for name in columns)
    fields = (concat(octet_length(value), lit(":"), value) for value in values)
    return sha2(concat(*(coalesce(field, lit("-")) for field in fields)), 256).alias(
        "leaf"
    )


def _add_row_numbers(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a zero-based global row ``number`` in the given sort order."""
    numbered = with_row_numbers(
        df.withColumn("all", lit(0)), ["all"], order_by, "number"
    )
    return numbered.withColumn("number", col("number") - 1).drop("all")


def build_manifest(
    docs: DataFrame, arity: int = 3, columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row.

    A leaf hashes the row's ``columns`` without truncation and distinguishes null from an empty
    string; other columns are ignored regardless of name. Leaves within a source are sorted by id
    (nulls last), then by digest, and each duplicate row gets its own leaf. Sources are sorted in
    byte order, nulls first. A single leaf is its own subroot, and a single subroot is the root. A
    proof has one step per level, holding the binary digests of the siblings ``before`` and
    ``after`` the path. Empty input returns no rows.
    """
    forest = MerkleForest(arity)
    row_number = col("number")
    with staged(docs.select("doc_id", "source", leaf_digest(columns))) as hashed:
        leaves = _add_row_numbers(hashed, "source", asc_nulls_last("doc_id"), "leaf")
    source_aggs = F.min(row_number).alias("first"), count("*").alias("width")
    sources = stage(
        _add_row_numbers(leaves.groupBy("source").agg(*source_aggs), "first")
    )
    n_sources, max_width = sources.agg(
        count("*"), coalesce(F.max("width"), lit(0))
    ).first()

    upper_tree = {"base": UPPER_BASE, "top": ROOT, "width": n_sources}
    upper_tree = {name: lit(value).cast("long") for name, value in upper_tree.items()}
    subroot_node = (
        UPPER_BASE + STRIDE * row_number if n_sources > 1 else upper_tree["top"]
    )
    source_trees = sources.select("source", "first", "width", subroot_node.alias("top"))
    leaves = join_on(leaves, source_trees, ["source"], "inner").withColumns(
        {"base": STRIDE * col("first"), "position": row_number - col("first")}
    )
    lower_pointers, subroots = forest.grow(
        leaves.withColumnRenamed("leaf", "digest"), max_width
    )
    subroots = stage(subroots)
    position = expr(f"top div {STRIDE}")
    upper_pointers, roots = forest.grow(
        subroots.withColumns({"position": position, **upper_tree}), n_sources
    )
    (root,) = roots.agg(F.min("digest")).first()

    entries = join_on(leaves, subroots.toDF("top", "subroot"), ["top"], "inner").select(
        node_number(0, col("position"), col("width")).alias("node"),
        struct("doc_id", "source", "leaf", "subroot").alias("entry"),
    )
    # Use a full join: in a single-document corpus the leaf is the root and has no pointer.
    pointers = lower_pointers.union(upper_pointers).join(entries, "node", "full")
    proofs = forest.prove(pointers, forest.depth(max_width) + forest.depth(n_sources))
    return proofs.filter(col("entry").isNotNull()).select(
        "entry.*",
        lit(root).cast("string").alias("root"),
        coalesce("segment", array().cast(PROOF)).alias("proof"),
    )


def _find_changed_leaves(manifest: DataFrame, current_leaves: DataFrame) -> DataFrame:
    """Pair each missing manifest ``leaf`` with the smallest unlisted leaf for its id, if any."""
    flagged_dfs = (
        df.select("doc_id", "leaf", lit(True).alias(name))
        for name, df in (("is_listed", manifest), ("is_present", current_leaves))
    )
    is_listed, is_present = (count(name) > 0 for name in ("is_listed", "is_present"))
    unmatched = stage(
        union_tables(*flagged_dfs)
        .groupBy("doc_id", "leaf")
        .agg(is_listed.alias("is_listed"), (is_listed != is_present).alias("differs"))
        .filter("differs")
    )
    added_by_id = unmatched.filter(~col("is_listed")).groupBy("doc_id")
    replacements = added_by_id.agg(F.min("leaf").alias("successor"))
    missing_leaves = join_on(
        unmatched.filter("is_listed"), replacements, ["doc_id"], "left"
    )
    return stage(missing_leaves.select("leaf", struct("successor").alias("change")))


def verify_documents(
    manifest: DataFrame, docs: DataFrame, columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Return the manifest with a recomputed ``folded_root``, ``verified`` if it equals ``root``.

    The root is recomputed from the entry's proof and the document's current leaf in ``docs``, so
    changing either fails verification. A missing document gives a null root. For null or duplicate
    ids, an entry matches its original row if any copy remains, and otherwise an unlisted row with
    the same id. An empty manifest returns no rows.
    """
    changes = _find_changed_leaves(
        manifest, docs.select("doc_id", leaf_digest(columns))
    )
    current_leaf = when(col("change").isNull(), col("leaf")).otherwise(
        col("change.successor")
    )
    entries = manifest.select("doc_id", "source", "leaf", "subroot", "root", "proof")
    return (
        join_on(entries, changes, ["leaf"], "left")
        .select(
            *entries.columns,
            compute_root_from_proof(current_leaf, col("proof")).alias("folded_root"),
        )
        .withColumn("verified", coalesce(col("folded_root") == col("root"), lit(False)))
    )


def find_unlisted_documents(
    manifest: DataFrame, docs: DataFrame, columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Return ``doc_id`` and ``leaf`` for each row added or changed since the manifest was built."""
    return without_match(
        docs.select("doc_id", leaf_digest(columns)), manifest, ["leaf"]
    )
