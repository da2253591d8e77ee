"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), with LSH banding."""

import numpy as np

from taskloom.llm.batches import splitmix64

# Number of elements sampled at a time, chosen so that the working set fits in the CPU cache.
_TILE_SIZE = 256


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Map unsigned integers to floats in the open interval (0, 1)."""
    return (bits.astype(np.float32) + np.float32(0.5)) * np.float32(
        (1 - 2.0**-22) / (np.iinfo(bits.dtype).max + 1)
    )


class WeightedMinHash:
    """MinHash for weighted sets: two sets' samples collide with probability equal to their weighted Jaccard similarity."""

    def __init__(self, bands: int, rows: int):
        self._bands = bands
        self._seeds = splitmix64(
            np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)
        ).reshape(2, -1, 1)

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: one hash per sampled (element, quantized log weight) pair. The set must not be empty."""
        keys = splitmix64(elements.astype(np.uint64))
        log_weights = np.log(weights, dtype=np.float32)
        sample_idx = np.arange(self._seeds.shape[1])
        min_log_a = np.full(len(sample_idx), np.inf, np.float32)
        samples = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(keys), _TILE_SIZE):
            tile = slice(start, start + _TILE_SIZE)
            # r and c follow Gamma(2, 1) and beta is uniform; all depend only on the element and the sample index.
            c_bits = splitmix64(keys[tile] ^ self._seeds[0])
            r_beta_bits = splitmix64(keys[tile] ^ self._seeds[1])
            c_bits = c_bits.view(np.uint32)
            r_beta_bits = r_beta_bits.view(np.uint16)
            c = -np.log(
                _bits_to_uniform(c_bits[:, 0::2]) * _bits_to_uniform(c_bits[:, 1::2])
            )
            r = -np.log(
                _bits_to_uniform(r_beta_bits[:, 0::4])
                * _bits_to_uniform(r_beta_bits[:, 1::4])
            )
            beta = _bits_to_uniform(r_beta_bits[:, 2::4])
            t = np.floor(log_weights[tile] / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)

            min_idx = log_a.argmin(axis=1)
            tile_samples = keys[tile][min_idx] + t[sample_idx, min_idx].astype(
                np.int64
            ).view(np.uint64)
            samples = np.where(
                log_a[sample_idx, min_idx] < min_log_a, tile_samples, samples
            )
            min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
        return splitmix64(samples ^ self._seeds[0, :, 0])

    def buckets(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per band. Two sets share a key if all samples in that band match."""
        return (
            self.samples(elements, weights)
            .reshape(self._bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )
