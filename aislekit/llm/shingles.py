"""Word shingle sets, MinHash signatures, and clustering by exact Jaccard similarity within a task."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from aislekit.llm.words import lengths_to_offsets, split_words

MINHASHES = 128
SKETCH_WORDS = 2 * MINHASHES // 64
# False negative rate of the sketch filter for a pair exactly at the similarity threshold.
SKETCH_MISS_RATE = 1e-5
# 2^64 divided by the golden ratio: an odd multiplier that mixes each bit into the higher bits.
HASH_MIX_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BIT_OF_PAIRS = np.uint64(0x5555555555555555)
MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 32, size=MINHASHES, dtype=np.uint32) | 1
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle of all its words, and a text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[words.codes]
    padded = np.insert(hashes, np.repeat(words.offsets[1:], width), 0)
    shingles = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        shingles = _mix_hashes(shingles + padded[position : position + len(shingles)])
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    counts = np.diff(words.offsets)
    ends = starts + np.maximum(counts - width + 1, counts > 0)
    return [_sorted_distinct(shingles[start:end]) for start, end in zip(starts, ends)]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values * HASH_MIX_MULTIPLIER
    return mixed ^ mixed >> 32


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return a row of 16-bit MinHash values per set. The fraction of matching values estimates Jaccard similarity."""
    sizes = np.array([len(shingles) for shingles in sets])
    minhashes = np.zeros((MINHASHES, len(sets)), np.uint32)
    if sizes.any():
        values = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        minhashes[:, sizes > 0] = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in MULTIPLIERS
        ]
    return _mix_hashes(minhashes.T.astype(np.uint64)).astype("<u2", order="C")


def build_sketches(signature_rows: np.ndarray) -> np.ndarray:
    """Pack two bits of each MinHash value, enough to filter out most dissimilar pairs at an eighth of the size."""
    bits = signature_rows[:, :, None] >> np.arange(2) & 1
    return np.packbits(bits.reshape(len(signature_rows), -1), axis=1).view("<u8")


def read_sketches(column: pa.Array) -> np.ndarray:
    """Deserialize a binary column into one sketch per row."""
    return np.frombuffer(
        b"".join(column.to_numpy(zero_copy_only=False)), "<u8"
    ).reshape(-1, SKETCH_WORDS)


def sketch_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distance between sketches, counted in two-bit MinHash values."""
    diff_bits = left ^ right
    return np.bitwise_count((diff_bits | diff_bits >> 1) & LOW_BIT_OF_PAIRS).sum(
        axis=-1
    )


def max_sketch_distance(threshold: float) -> int:
    """Return the sketch distance cutoff that similar sets exceed with probability at most ``SKETCH_MISS_RATE``."""
    mismatch_rate = 0.75 * (1 - threshold)
    pmf = (
        math.comb(MINHASHES, n)
        * mismatch_rate**n
        * (1 - mismatch_rate) ** (MINHASHES - n)
        for n in range(MINHASHES + 1)
    )
    return next(
        distance
        for distance, cdf in enumerate(accumulate(pmf))
        if cdf >= 1 - SKETCH_MISS_RATE
    )


def exact_roots(
    sets: list[np.ndarray],
    sketch_rows: np.ndarray,
    threshold: Fraction,
    max_distance: int,
) -> np.ndarray:
    """Return the lowest index in each set's connected component, linking at Jaccard similarity >= ``threshold``.

    Each set is compared only with unvisited sets, so exact duplicates take linear time.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    set_codes = [codes[start:end] for start, end in pairwise(lengths_to_offsets(sizes))]
    last_seen_in = np.full(len(distinct), -1, np.int32)
    roots = np.full(len(sets), -1)
    for root in range(len(sets)):
        if roots[root] >= 0:
            continue
        roots[root], stack = root, [root]
        while stack:
            current, candidates = stack.pop(), np.flatnonzero(roots < 0)
            candidates = candidates[
                sketch_distances(sketch_rows[current], sketch_rows[candidates])
                <= max_distance
            ]
            if not len(candidates):
                continue
            last_seen_in[set_codes[current]] = current
            is_shared = (
                last_seen_in[
                    np.concatenate([set_codes[candidate] for candidate in candidates])
                ]
                == current
            )
            intersection = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[current] + sizes[candidates] - intersection
            neighbors = candidates[
                intersection * threshold.denominator >= union * threshold.numerator
            ]
            roots[neighbors] = root
            stack.extend(neighbors)
    return roots
