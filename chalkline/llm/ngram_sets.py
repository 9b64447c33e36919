"""Executor-side functions of the Jaccard join that sketch, compare and verify n-gram sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa

from chalkline.llm.arrays import (
    TextBuffer,
    WordSpans,
    to_list_array,
    mix64,
    lengths_to_offsets,
    find_run_offsets,
)
from chalkline.llm.chosen_path import N_DRAWS
from chalkline.llm.tasks import Columns, iter_group_slices

SKETCH_SCHEMA = (
    "sum_1 bigint, sum_2 bigint, n_grams bigint, draws array<int>, signature binary"
)
CLIQUE_SCHEMA = "set_id bigint, text_hash bigint, copies bigint, clique bigint"
CANDIDATE_SCHEMA = "tile bigint, group int, place int, set_id bigint, text_hash bigint, copies bigint, partners binary"
LINK_TOTALS_SCHEMA = "set_id bigint, hub bigint, n_links bigint"
LINK_PAIRS_SCHEMA = "left_id bigint, right_id bigint, similarity double"
NO_CLIQUE = 0

_MULTIPLIERS = mix64(np.arange(1, N_DRAWS + 1, dtype=np.uint64)) | np.uint64(1)
# Approximate limits on the n-grams per side of a group and on the matrix cells per comparison step.
_NGRAMS_PER_SIDE = 500_000
_MAX_MATRIX_CELLS = 1 << 22


def sketch(n: int, texts: TextBuffer) -> Columns:
    """Return each text's two n-gram checksums, n-gram count, MinHash draws, and signature of one byte per draw."""
    hashes, offsets = _hash_ngrams(texts, n)
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(hashes * multiplier, offsets[:-1])
            for multiplier in _MULTIPLIERS
        ]
    )
    draws = mix64(min_hashes).ravel()
    bounds = N_DRAWS * np.arange(len(texts) + 1)
    sums = [
        np.add.reduceat(values, offsets[:-1]).view(np.int64)
        for values in (hashes, mix64(hashes))
    ]
    return (
        *sums,
        np.diff(offsets),
        to_list_array(bounds, draws.astype(np.int32)),
        TextBuffer(draws.astype(np.uint8), bounds).to_arrow(),
    )


def find_cliques(
    n: int, threshold: float, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Yield the sets that are close to their group's consensus, the n-grams found in a majority of its sets.

    Jaccard distance is a metric, so all sets within half the allowed distance of one consensus are linked. The
    clique id is a hash of the consensus, so groups with the same consensus derive the same id independently.
    """
    for rows, group_offsets in iter_group_slices(batch, offsets):
        hashes, bounds = _hash_ngrams(TextBuffer.of(rows["text"]), n)
        for start, end in pairwise(group_offsets.tolist()):
            ngrams, col_idx, set_idx = _build_incidence(hashes, bounds[start : end + 1])
            in_consensus = 2 * np.bincount(col_idx) > end - start
            overlaps = np.bincount(set_idx, in_consensus[col_idx])
            similarities = overlaps / (
                np.bincount(set_idx) + in_consensus.sum() - overlaps
            )
            members = rows.take(
                start + np.flatnonzero(similarities >= (1 + threshold) / 2)
            )
            clique_ids = np.full(
                len(members), ngrams[in_consensus].sum() | np.uint64(1)
            ).view(np.int64)
            yield members["set_id"], members["text_hash"], members["copies"], clique_ids


def find_candidates(
    fewest_shared: int, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Group the sets of each tile that have candidates, and yield each with a bitmask of its candidates' positions.

    Two sets are a candidate pair if they share at least ``fewest_shared`` draws, but no earlier bucket and no clique.
    """
    signatures = TextBuffer.of(batch["signature"]).data.reshape(-1, N_DRAWS)
    sides, ngram_counts, cliques = (
        batch[name].to_numpy() for name in ("side", "n_grams", "clique")
    )
    earlier_buckets = batch["earlier_buckets"].flatten().to_numpy()
    earlier_offsets = lengths_to_offsets(
        batch["earlier_buckets"].value_lengths().to_numpy()
    )
    candidates = []
    for start, end in pairwise(offsets.tolist()):
        bounds = earlier_offsets[start : end + 1]
        if _has_common_value(earlier_buckets, bounds):
            continue
        is_candidate = (
            _count_shared_draws(signatures[start:end]) >= fewest_shared
        ) & ~np.eye(end - start, dtype=bool)
        is_candidate &= (cliques[start:end, None] != cliques[start:end]) | (
            cliques[start:end] == NO_CLIQUE
        )
        if not is_candidate.any():
            continue
        is_candidate &= (sides[start:end, None] == -sides[start:end]) & (
            _compute_intersection_sizes(earlier_buckets, bounds) == 0
        )
        for group, (members, adjacency) in enumerate(
            _partition_candidates(is_candidate, ngram_counts[start:end])
        ):
            masks = np.packbits(adjacency, axis=1)
            candidates += [
                (start + member, group, pos, masks[pos].tobytes())
                for pos, member in enumerate(members)
            ]
    if candidates:
        row_idx, groups, positions, masks = zip(*candidates)
        candidate_rows = batch.select(["tile", "set_id", "text_hash", "copies"]).take(
            np.array(row_idx)
        )
        yield candidate_rows["tile"], groups, positions, *candidate_rows.columns[
            1:
        ], masks


def verify(
    n: int,
    threshold: float,
    report: Callable[..., Columns],
    batch: pa.RecordBatch,
    offsets: np.ndarray,
) -> Iterator[Columns]:
    """Yield ``report(ids, copies, similarities)`` for each group, with similarities zeroed except for confirmed links."""
    # Duplicate input rows arrive with the same position, so keep only the first of each.
    run_offsets = np.union1d(find_run_offsets(batch["place"].to_numpy()), offsets)
    for rows, group_offsets in iter_group_slices(
        batch.take(run_offsets[:-1]), np.searchsorted(run_offsets, offsets)
    ):
        hashes, bounds = _hash_ngrams(TextBuffer.of(rows["text"]), n)
        ids = rows["set_id"].to_numpy()
        copies = rows["copies"].to_numpy()
        masks = TextBuffer.of(rows["partners"])
        results = []
        for start, end in pairwise(group_offsets.tolist()):
            packed_masks = masks.data[
                masks.offsets[start] : masks.offsets[end]
            ].reshape(end - start, -1)
            overlaps = _compute_intersection_sizes(hashes, bounds[start : end + 1])
            similarities = overlaps / (
                overlaps.diagonal()[:, None] + overlaps.diagonal() - overlaps
            )
            similarities *= (similarities >= threshold) & np.unpackbits(
                packed_masks, axis=1, count=end - start
            )
            results.append(report(ids[start:end], copies[start:end], similarities))
        yield [*map(np.concatenate, zip(*results))]


def link_totals(
    ids: np.ndarray, copies: np.ndarray, similarities: np.ndarray
) -> Columns:
    """Return each linked set's id, the id of its component's representative, and its number of linked documents."""
    is_link = similarities > 0
    has_links = is_link.any(axis=1)
    return (
        ids[has_links],
        ids[_label_components(is_link)[has_links]],
        is_link[has_links] @ copies,
    )


def link_pairs(
    ids: np.ndarray, copies: np.ndarray, similarities: np.ndarray
) -> Columns:
    """Return each linked pair once, with its similarity."""
    left_idx, right_idx = np.nonzero(np.triu(similarities))
    return ids[left_idx], ids[right_idx], similarities[left_idx, right_idx]


def _hash_ngrams(texts: TextBuffer, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes, including duplicates, and each text's offset into them. Every text has at least one."""
    words = WordSpans.of(texts.lowered())
    offsets = lengths_to_offsets(np.maximum(words.counts - n + 1, 1))
    hashes = np.zeros(offsets[-1], np.uint64)
    hashes[np.repeat(words.counts >= n, np.diff(offsets))] = words.hash_windows(
        words.windows(n), n
    )
    for size in range(1, n):
        short_idx = np.flatnonzero(words.counts == size)
        hashes[offsets[short_idx]] = words.hash_windows(words.offsets[short_idx], size)
    return hashes, offsets


def _partition_candidates(
    is_candidate: np.ndarray, ngram_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partition candidates into groups whose texts fit in one task. Yield each group's members and adjacency matrix."""
    labels = _label_components(is_candidate)
    for label in set(labels[is_candidate.any(axis=1)].tolist()):
        component = np.flatnonzero(labels == label)
        sides = lengths_to_offsets(ngram_counts[component])[:-1] // _NGRAMS_PER_SIDE
        for left, right in combinations_with_replacement(
            sorted(set(sides.tolist())), 2
        ):
            in_group = (sides == left) | (sides == right)
            members = component[in_group]
            member_sides = sides[in_group]
            adjacency = is_candidate[members][:, members] & (
                member_sides[:, None] + member_sides == left + right
            )
            if (has_candidate := adjacency.any(axis=1)).any():
                yield members[has_candidate], adjacency[has_candidate][:, has_candidate]


def _has_common_value(values: np.ndarray, bounds: np.ndarray) -> bool:
    """Check whether all sets delimited by ``bounds`` share a value. Each set must be free of duplicates."""
    sorted_values = np.sort(values[bounds[0] : bounds[-1]])
    n_others = len(bounds) - 2
    return n_others == 0 or bool(
        (sorted_values[n_others:] == sorted_values[:-n_others]).any()
    )


def _count_shared_draws(signatures: np.ndarray) -> np.ndarray:
    step = max(_MAX_MATRIX_CELLS // signatures.size, 1)
    blocks = (
        signatures[start : start + step, None] == signatures
        for start in range(0, len(signatures), step)
    )
    return np.concatenate(
        [block.view(np.uint8).sum(axis=2, dtype=np.uint8) for block in blocks]
    )


def _build_incidence(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct values of the sets delimited by ``bounds``, and the sorted (value, set) incidence indices."""
    n_sets = len(bounds) - 1
    distinct, col_idx = np.unique(values[bounds[0] : bounds[-1]], return_inverse=True)
    cells = np.sort(col_idx * n_sets + np.repeat(np.arange(n_sets), np.diff(bounds)))
    return distinct, *np.divmod(cells[find_run_offsets(cells)[:-1]], n_sets)


def _compute_intersection_sizes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes of the sets delimited by ``bounds``, as a product of incidence matrices."""
    n_sets = len(bounds) - 1
    _, col_idx, set_idx = _build_incidence(values, bounds)
    sizes = np.bincount(set_idx, minlength=n_sets)
    is_shared = np.bincount(col_idx) > 1
    set_idx = set_idx[is_shared[col_idx]]
    col_idx = np.cumsum(is_shared)[col_idx[is_shared[col_idx]]] - 1
    overlaps = np.zeros((n_sets, n_sets))
    width = max(_MAX_MATRIX_CELLS // n_sets, 1)
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, width):
        block_slice = slice(*np.searchsorted(col_idx, [start, start + width]))
        block = np.zeros((n_sets, min(width, n_columns - start)), np.float32)
        block[set_idx[block_slice], col_idx[block_slice] - start] = 1
        overlaps += block @ block.T
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        np.minimum.at(min_labels, labels, min_labels.copy())
        labels = min_labels[min_labels]
