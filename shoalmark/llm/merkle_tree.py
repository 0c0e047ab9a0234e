"""Merkle trees of any size as DataFrames, with all inclusion proofs computed by pointer jumping.

Every node starts with a pointer to its parent and a one-step proof segment holding its left and
right siblings. A self-join replaces each pointer with its target's pointer and appends the target's
segment, doubling the distance covered (Wyllie, "The complexity of parallel computations", 1979).
The leaves of a tree of depth d reach the root in log d joins.

A node's number is its tree's ``base``, plus its level, plus ``STRIDE`` times its position.
"""

from __future__ import annotations

import math
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    floor,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from shoalmark.cluster.scratch import stage, staged
from shoalmark.cluster.tiles import hash_bucket, get_shuffle_partitions
from shoalmark.operators.joins import join_on, salted_join

STRIDE = 128
ROOT = -1

# Level offset for the upper tree, whose leaves are the roots of the other trees.
UPPER_BASE = STRIDE // 2

PROOF = "array<struct<before:binary,after:binary>>"

_NODES_PER_BLOCK = 1024
_POINTERS_PER_KEY = 128


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from a leaf digest and its inclusion proof."""

    def hash_parent(digest: Column, step: Column) -> Column:
        before, after = (lower(F.hex(step[side])) for side in ("before", "after"))
        return sha2(concat(before, digest, after), 256)

    return aggregate(proof, leaf, hash_parent)


def _ceil_div(count: Column, divisor: Column | int) -> Column:
    return call_function("div", count + divisor - 1, lit(divisor))


def node_number(level: Column | int, position: Column, width: Column) -> Column:
    """Return a node's number on a level of ``width`` nodes, or ``top`` if it is the only node."""
    return when(width > 1, col("base") + level + STRIDE * position).otherwise(
        col("top")
    )


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees where every ``arity`` consecutive nodes (fewer at a level's end) share a parent.

    A parent's digest is the SHA-256 of its children's concatenated hex digests.
    """

    arity: int

    def __post_init__(self):
        if self.arity < 2:
            raise ValueError("A parent must be able to have two children.")

    def depth(self, n_leaves: int) -> int:
        """Return the number of steps from a leaf to the root in a tree with ``n_leaves`` leaves."""
        return next(
            steps for steps in range(UPPER_BASE) if self.arity**steps >= n_leaves
        )

    @property
    def _levels_per_pass(self) -> int:
        return max(1, self.depth(_NODES_PER_BLOCK + 1) - 1)

    def _blocks(self, nodes: DataFrame) -> DataFrame:
        """Group nodes into aligned blocks and hash the ``levels`` up to each block's root."""
        block_size = self.arity**self._levels_per_pass

        def append_parent_level(levels: Column, level: Column) -> Column:
            children = element_at(levels, -1)
            parents = transform(
                sequence(lit(1), size(children), lit(self.arity)),
                lambda start: sha2(
                    array_join(F.slice(children, start, self.arity), ""), 256
                ),
            )
            is_root = col("width") <= F.pow(lit(self.arity), level)
            return array_append(levels, when(is_root, children).otherwise(parents))

        digests = sort_array(collect_list(struct("position", "digest")))["digest"]
        steps = sequence(lit(0), lit(self._levels_per_pass - 1))
        levels = aggregate(
            steps, array(digests).cast("array<array<string>>"), append_parent_level
        )
        block = expr(f"position div {block_size}").alias("block")
        return stage(
            nodes.groupBy("base", "top", "width", block).agg(levels.alias("levels"))
        )

    def _pointers(self, blocks: DataFrame) -> DataFrame:
        """Return each ``node`` below a block's root, with its parent and a one-step ``segment``."""
        digests = col("digests")
        scale = F.pow(lit(self.arity), "level").cast("long")

        def build_proof_step(_: Column, index: Column) -> Column:
            offset = index % self.arity
            slices = {
                "before": (index - offset + 1, offset),
                "after": (index + 2, self.arity - 1 - offset),
            }
            siblings = {
                side: array_join(F.slice(digests, *bounds), "")
                for side, bounds in slices.items()
            }
            return struct(
                *(unhex(hex_str).alias(side) for side, hex_str in siblings.items())
            )

        width = _ceil_div(col("width"), scale)
        level = col("level")
        nodes_per_block = _ceil_div(lit(self.arity**self._levels_per_pass), scale)
        position = col("block") * nodes_per_block + col("at")
        parent_position_and_width = (
            floor(position / self.arity),
            _ceil_div(width, self.arity),
        )
        non_root_levels = F.slice("levels", 1, self._levels_per_pass)
        return (
            blocks.select("*", posexplode(non_root_levels).alias("level", "digests"))
            .filter(width > 1)
            .select(
                "*",
                posexplode(transform(digests, build_proof_step)).alias("at", "step"),
            )
            .select(
                node_number(level, position, width).alias("node"),
                node_number(level + 1, *parent_position_and_width).alias("ancestor"),
                array("step").alias("segment"),
            )
        )

    def grow(self, nodes: DataFrame, max_width: int) -> tuple[DataFrame, DataFrame]:
        """Build the forest and return its parent pointers and the ``digest`` of each root (``top``).

        ``nodes`` has the ``position`` and ``digest`` of each leaf, and its tree's ``base``, ``top``
        and ``width``, which is at most ``max_width``. Each shuffle builds several levels.
        """
        levels_per_pass = self._levels_per_pass
        pointers = []
        roots = []
        for _ in range(max(1, math.ceil(self.depth(max_width) / levels_per_pass))):
            blocks = self._blocks(nodes)
            pointers.append(self._pointers(blocks))
            ancestors = blocks.select(
                (col("base") + levels_per_pass).alias("base"),
                "top",
                _ceil_div(col("width"), self.arity**levels_per_pass).alias("width"),
                col("block").alias("position"),
                element_at("levels", -1)[0].alias("digest"),
            )
            roots.append(ancestors.filter(col("width") == 1).select("top", "digest"))
            nodes = ancestors.filter(col("width") > 1)
        return reduce(DataFrame.union, pointers), reduce(DataFrame.union, roots)

    def _jump(self, pointers: DataFrame, distance: int) -> DataFrame:
        """Double the pointer distance for the nodes still reachable from a leaf."""
        level = pmod("node", lit(STRIDE))
        active = pointers.filter((level % (2 * distance) == 0) | (level >= UPPER_BASE))
        targets = pointers.filter(level > 0).select(
            col("node").alias("ancestor"), struct("ancestor", "segment").alias("onward")
        )
        # Join key skew grows each pass: more nodes share an ancestor, until all point to the root.
        n_salts = min(
            math.ceil(self.arity**distance / _POINTERS_PER_KEY),
            16 * get_shuffle_partitions(pointers),
        )
        if n_salts == 1:
            joined = join_on(active, targets, ["ancestor"], "left")
        else:
            joined = salted_join(
                active, targets, ["ancestor"], "left", hash_bucket(n_salts, "node")
            )
        updated_columns = {
            "ancestor": coalesce("onward.ancestor", "ancestor"),
            "segment": coalesce(concat("segment", "onward.segment"), "segment"),
        }
        return joined.withColumns(updated_columns).drop("onward")

    def prove(self, pointers: DataFrame, depth: int) -> DataFrame:
        """Extend ``segment`` to a full proof for every leaf within ``depth`` levels of the root.

        Extra columns are preserved. Each pointer-jumping pass is staged, then released once the
        next has been staged.
        """
        with ExitStack() as stack:
            for iteration in range(max(depth - 1, 0).bit_length()):
                with stack.pop_all():
                    pointers = stack.enter_context(staged(pointers))
                pointers = self._jump(pointers, 2**iteration)
            return stage(pointers)
