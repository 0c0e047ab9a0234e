"""Brute-force reference implementations used to verify the operators."""

import hashlib
from collections import defaultdict
from itertools import combinations

import numpy as np


def edit_distance(pattern, text, anywhere=False):
    """Return the edit distance to the full text or, with ``anywhere``, to its closest substring."""
    text, positions = np.array(text), np.arange(len(text) + 1)
    row = positions * (not anywhere)
    for symbol in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (text != symbol), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row.min() if anywhere else row[-1]


def compare_all_pairs(rows, threshold_percent):
    """Cluster near-duplicate (doc_id, text) rows by Jaccard similarity and return results by ID."""
    tokens_by_id = {doc_id: text.encode().lower().split() for doc_id, text in rows}
    shingle_ids = defaultdict(lambda: len(shingle_ids))
    bitsets = {}
    for doc_id, tokens in tokens_by_id.items():
        shingles = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
        bitsets[doc_id] = sum(1 << shingle_ids[shingle] for shingle in shingles)
    labels = {doc_id: doc_id for doc_id in bitsets}
    for (id_a, bits_a), (id_b, bits_b) in combinations(bitsets.items(), 2):
        is_similar = (
            100 * (bits_a & bits_b).bit_count()
            >= threshold_percent * (bits_a | bits_b).bit_count()
        )
        if bits_a and is_similar and labels[id_a] != labels[id_b]:
            low, high = sorted([labels[id_a], labels[id_b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {
        doc_id: (
            doc_id,
            bitsets[doc_id].bit_count(),
            labels[doc_id],
            labels[doc_id] == doc_id,
        )
        for doc_id in bitsets
    }


def find_periodic_runs(words, min_length=12):
    """Return a sorted list of (start, period, length) tuples, one per periodic run."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        is_match = np.pad(symbols[:-period] == symbols[period:], 1)
        for start, end in np.flatnonzero(np.diff(is_match)).reshape(-1, 2).tolist():
            if (length := end - start + period) >= max(min_length, 2 * period):
                runs.setdefault((start, length), period)
    return sorted((start, period, length) for (start, length), period in runs.items())


def words_left(words, runs):
    dropped_positions = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_positions]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def hash_leaf(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return sha256(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def build_merkle_tree(digests, arity):
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in digests], range(len(digests))
    while len(digests) > 1:
        groups = [digests[i : i + arity] for i in range(0, len(digests), arity)]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, arity) for position in positions)
        ):
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        digests, positions = [sha256("".join(group)) for group in groups], [
            i // arity for i in positions
        ]
    return digests[0], proofs


def build_expected_manifest(rows, arity=3):
    """Build (doc_id, source, leaf, subroot, root, proof) tuples from full document rows."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[3]].append((row[0] is None, row[0], hash_leaf(*row)))
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    source_leaves = [sorted(by_source[source]) for source in sources]
    trees = [
        build_merkle_tree([leaf for *_, leaf in leaves], arity)
        for leaves in source_leaves
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (doc_id, source, leaf, subroot, root, proof + subroot_proof)
        for source, leaves, (subroot, proofs), subroot_proof in zip(
            sources, source_leaves, trees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(leaves, proofs)
    ]
