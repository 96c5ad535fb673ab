"""Word shingle sets: size bands, blocking keys and Jaccard similarity checks."""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

# `key % NUM_BANDS` is a key's size band. Band b contains the set sizes with bit length b.
NUM_BANDS = 32

_BITS_PER_SHINGLE = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if their `words`-word shingle sets have a Jaccard similarity of at least `percent`%."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Non-blank text shorter than a shingle yields one hash."""
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(self.words, len(words)))),
            strict=False
        )
        hashes = np.sort(
            np.fromiter(map(xxh3_64_intdigest, map(b" ".join, shingles)), np.uint64)
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def is_reached(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their overlap and the sum of their sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return blocking keys. Two similar sets share more than `spare_keys` keys in the smaller set's size band.

        Each band hash-partitions the shingles into buckets, and a key fingerprints a set's shingles in one bucket.
        Sets that differ in d shingles differ in at most d buckets. So if both order their buckets by the same
        rule (here, largest first), their first d + n keys have at least n in common.
        """
        size = len(shingles)
        min_match_size = -(-size * self.percent // 100)
        keys = [np.zeros(0, np.uint64)]
        for band in range(max(1, min_match_size.bit_length()), size.bit_length() + 1):
            num_buckets = self._keys_needed(2**band - 1, band)
            bucket_ids = (shingles % num_buckets).astype(np.intp)
            bucket_hashes = np.arange(num_buckets, dtype=np.uint64) * _HASH_MULTIPLIER
            np.add.at(bucket_hashes, bucket_ids, shingles)
            bucket_order = np.argsort(
                -np.bincount(bucket_ids, minlength=num_buckets), kind="stable"
            )
            keys.append(
                bucket_hashes[bucket_order[: self._keys_needed(size, band)]]
                // NUM_BANDS
                * NUM_BANDS
                + band
            )
        return np.concatenate(keys).view(np.int64)

    def spare_keys(self, band: int) -> int:
        """Return how many keys a set can drop in this band and still share a key with every similar set."""
        return self._most_differences(2**band - 1) // 4 + 6

    def _keys_needed(self, size: int, band: int) -> int:
        return self._most_differences(size) + self.spare_keys(band) + 1

    def _most_differences(self, size: int) -> int:
        return size * (100 - self.percent) // self.percent


def bitmap_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one bitmap per set as a row of 64-bit words, with a bit set for each shingle hash."""
    num_bits = 64 * (max(map(len, shingle_sets)) * _BITS_PER_SHINGLE // 64 + 1)
    bits = np.zeros((len(shingle_sets), num_bits), bool)
    for row, shingles in zip(bits, shingle_sets, strict=True):
        row[(shingles >> 24) % num_bits] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def overlap_upper_bounds(
    signatures: np.ndarray, sizes: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the overlap between the set at index `probe` and each candidate set.

    Each bit that differs between two signatures implies at least one shingle in the symmetric difference.
    """
    hamming_distances = np.bitwise_count(
        signatures[candidates] ^ signatures[probe]
    ).sum(axis=1, dtype=np.int64)
    return np.minimum(
        (sizes[probe] + sizes[candidates] - hamming_distances) // 2,
        np.minimum(sizes[probe], sizes[candidates]),
    )


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the exact intersection size of two sorted sets."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )
