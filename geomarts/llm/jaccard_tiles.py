"""Per-tile processing for the Jaccard join: prune candidate pairs, then verify the rest.

A tile pairs a bounded block of texts with itself or with another block. Its remaining candidate
pairs are encoded as one bitmap per text, indexed by position within the tile (``slot``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geomarts.llm import minhash, tasks

CANDIDATES_SCHEMA = pa.schema(
    {
        "tile": pa.string(),
        "slot": pa.int32(),
        "node": pa.int64(),
        "partners": pa.binary(),
    }
)
PAIRS_SCHEMA = pa.schema(
    {"id_a": pa.int64(), "id_b": pa.int64(), "similarity": pa.float64()}
)
LINK_COUNTS_SCHEMA = pa.schema(
    {"node": pa.int64(), "root": pa.int64(), "links": pa.int64()}
)


def _candidate_pair_mask(
    signatures: np.ndarray, n_left: int, skip_keys: np.ndarray, needed: list[int]
) -> np.ndarray:
    """Return a boolean matrix marking the tile's pairs that remain after pruning.

    The first ``n_left`` signatures form the left block. Pairs that match in any row of
    ``skip_keys`` are skipped because they are handled elsewhere.
    """
    pair_mask = np.zeros((len(signatures), len(signatures)), bool)
    for index in range(min(n_left, len(signatures) - 1)):
        start = n_left if n_left < len(signatures) else index + 1
        is_skipped = (skip_keys[:, start:] == skip_keys[:, index, None]).any(axis=0)
        candidates = start + np.flatnonzero(~is_skipped)
        pair_mask[
            index, minhash.filter_candidates(signatures, index, candidates, needed)
        ] = True
    return pair_mask


def prune(batches: tasks.Batches, band_values: int, needed: list[int]) -> tasks.Batches:
    """Prune tiles by signature, emitting a ``CANDIDATES_SCHEMA`` row per text still in a pair.

    A pair that shares several buckets is evaluated only in the first. Pairs within a clique are
    skipped.
    """

    def iter_pruned_tiles() -> Iterator[tuple]:
        for batch in batches:
            for tile, band, left, right in zip(*batch.columns):
                members = pa.concat_arrays(
                    [side.values for side in (left, right) if side.is_valid]
                )
                data, _ = tasks.bytes_and_offsets(members.field("signature"))
                signatures = data.view(minhash.SIGNATURE_DTYPE).reshape(
                    -1, minhash.SIGNATURE_LENGTH
                )
                earlier_bands = signatures.view(
                    f"u{signatures.itemsize * band_values}"
                )[:, : band.as_py()]
                cliques = members.field("clique").to_numpy().view(np.uint64)
                skip_keys = np.ascontiguousarray(np.vstack([cliques, earlier_bands.T]))
                pair_mask = _candidate_pair_mask(
                    signatures, len(left), skip_keys, needed
                )
                paired_indices = np.flatnonzero(
                    pair_mask.any(axis=0) | pair_mask.any(axis=1)
                )
                if len(paired_indices):
                    bitmaps = np.packbits(
                        pair_mask[np.ix_(paired_indices, paired_indices)], axis=1
                    )
                    nodes = members.field("node").to_numpy()[paired_indices]
                    slots = np.arange(len(nodes))
                    yield [tile.as_py()] * len(nodes), slots, nodes, list(
                        map(bytes, bitmaps)
                    )

    return tasks.coalesce_batches(iter_pruned_tiles(), CANDIDATES_SCHEMA)


class ShingleSets:
    """Shingle sets for a tile's texts, dictionary-encoded instead of hashed so overlaps are exact.

    Each set is stored as its symmetric difference from the shingles found in a majority of texts.
    This preserves the distances between sets and makes them cheap to compute for near duplicates.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = pc.split_pattern(texts, " ")
        codes = (
            words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        )
        lengths = words.value_lengths().to_numpy().astype(np.int64)
        codes = np.insert(
            codes, np.repeat(np.cumsum(lengths), np.maximum(width - lengths, 0)), 0
        )
        lengths = np.maximum(lengths, width)
        starts = minhash.shingle_start_offsets(lengths, width)
        base = len(codes) + 1
        shingles = codes[starts]
        for offset in range(1, width):
            encoded = pa.array(
                shingles * base + codes[starts + offset]
            ).dictionary_encode()
            shingles = encoded.indices.to_numpy().astype(np.int64)

        keys = np.sort(
            np.repeat(np.arange(len(texts)), lengths - width + 1) * base + shingles
        )
        slots, shingles = np.divmod(keys[np.diff(keys, prepend=-1) > 0], base)
        self._sizes = np.bincount(slots)
        doc_freq = np.bincount(shingles, minlength=base)
        common_shingles = np.flatnonzero(2 * doc_freq > len(texts))
        is_common = 2 * doc_freq[shingles] > len(texts)
        is_missing = np.ones((len(texts), len(common_shingles)), bool)
        is_missing[
            slots[is_common], np.searchsorted(common_shingles, shingles[is_common])
        ] = False
        missing_slots, missing_indices = np.nonzero(is_missing)
        slots = np.concatenate([slots[~is_common], missing_slots])
        shingles = np.concatenate(
            [shingles[~is_common], common_shingles[missing_indices]]
        )

        self._differences = np.bincount(slots, minlength=len(texts))
        self._of_text = np.split(
            shingles[np.argsort(slots)], np.cumsum(self._differences)[:-1]
        )
        self._owners = slots[np.argsort(shingles)]
        self._n_owners = np.bincount(shingles, minlength=base)
        self._owners_end = np.cumsum(self._n_owners)

    def similarities(self, slot: int, other_slots: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of the text at ``slot`` to each text in ``other_slots``."""
        diff_shingles = self._of_text[slot]
        counts = self._n_owners[diff_shingles]
        offsets = np.repeat(self._owners_end[diff_shingles] - np.cumsum(counts), counts)
        postings = self._owners[offsets + np.arange(len(offsets))]
        n_shared = np.bincount(postings, minlength=len(self._sizes))
        distances = (
            self._differences[slot]
            + self._differences[other_slots]
            - 2 * n_shared[other_slots]
        )
        total_sizes = self._sizes[slot] + self._sizes[other_slots]
        return (total_sizes - distances) / (total_sizes + distances)


def _iter_tiles(batches: tasks.Batches) -> Iterator[pa.RecordBatch]:
    for batch, bounds in tasks.rebatch_by_group(batches, "slot"):
        yield from (batch[start:stop] for start, stop in zip(bounds, bounds[1:]))


def _iter_verified_links(
    tile: pa.RecordBatch, width: int, threshold: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each slot, its candidates that meet the threshold, and their exact similarities."""
    shingle_sets = ShingleSets(tile["text"], width)
    bitmaps = tasks.bytes_and_offsets(tile["partners"])[0].reshape(len(tile), -1)
    for slot in np.flatnonzero(bitmaps.any(axis=1)):
        other_slots = np.flatnonzero(np.unpackbits(bitmaps[slot]))
        similarities = shingle_sets.similarities(slot, other_slots)
        if (is_linked := similarities >= threshold).any():
            yield slot, other_slots[is_linked], similarities[is_linked]


def verified_pairs(
    batches: tasks.Batches, width: int, threshold: float
) -> tasks.Batches:
    """Verify candidates against their texts and emit a ``PAIRS_SCHEMA`` row per linked pair."""
    chunks = (
        (
            tile["id"].take(np.full(len(other_slots), slot)),
            tile["id"].take(other_slots),
            similarities,
        )
        for tile in _iter_tiles(batches)
        for slot, other_slots, similarities in _iter_verified_links(
            tile, width, threshold
        )
    )
    return tasks.coalesce_batches(chunks, PAIRS_SCHEMA)


def verified_tallies(
    batches: tasks.Batches, width: int, threshold: float
) -> tasks.Batches:
    """Verify candidates and emit ``LINK_COUNTS_SCHEMA`` rows per node rather than per pair.

    ``links`` counts the documents linked to the node within the tile, and ``root`` is the smallest
    node id in its connected component within the tile.
    """

    def count_links(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        roots = nodes.copy()
        link_counts = np.zeros(len(nodes), np.int64)
        for slot, other_slots, _ in _iter_verified_links(tile, width, threshold):
            link_counts[slot] += copies[other_slots].sum()
            link_counts[other_slots] += copies[slot]
            if len(
                other_roots := roots[other_slots][roots[other_slots] != roots[slot]]
            ):
                roots_to_merge = np.append(other_roots, roots[slot])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return (
            nodes[link_counts > 0],
            roots[link_counts > 0],
            link_counts[link_counts > 0],
        )

    return tasks.coalesce_batches(
        map(count_links, _iter_tiles(batches)), LINK_COUNTS_SCHEMA
    )
