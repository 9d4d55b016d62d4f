"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), with LSH banding.

Two weighted sets produce the same sample with probability equal to their weighted Jaccard
similarity. Random numbers are derived by hashing each element, so no shared table is needed.
"""

import numpy as np

from biotally.llm.shingles import splitmix64

# Number of elements sampled per batch, chosen to keep the working arrays in the CPU cache.
_ELEMENT_BATCH_SIZE = 64


def _hash_to_uniforms(elements: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return six (element, sample) arrays of uniform values in the open interval (0, 1)."""
    bits = (
        splitmix64(elements[:, None] ^ salts)
        .view(np.int32)
        .reshape(len(elements), 6, -1)
    )
    return ((bits & (2**23 - 1)).astype(np.float32) + 0.5).swapaxes(
        0, 1
    ) * np.float32(2**-23)


def draw_samples(
    elements: np.ndarray, weights: np.ndarray, num_samples: int, seed: int
) -> np.ndarray:
    """Draw samples from a non-empty weighted set, each a hash of an element and its level."""
    elements = splitmix64(elements.view(np.uint64))
    salts = splitmix64(
        np.arange(3 * num_samples, dtype=np.uint64) + np.uint64((seed << 32) % 2**64)
    )
    log_weights = np.log(weights).astype(np.float32)
    sample_idx = np.arange(num_samples)
    min_scores = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        uniform = _hash_to_uniforms(elements[batch], salts)
        step = -np.log(uniform[0] * uniform[1])
        cost = -np.log(uniform[2] * uniform[3])
        level = np.floor(log_weights[batch, None] / step + uniform[4])
        score = np.log(cost) - step * (level - uniform[4] + 1)
        min_idx = score.argmin(axis=0)
        sample = elements[batch][min_idx] + level[min_idx, sample_idx].astype(
            np.int64
        ).view(np.uint64)
        signature = np.where(score[min_idx, sample_idx] < min_scores, sample, signature)
        min_scores = np.minimum(score[min_idx, sample_idx], min_scores)
    return signature


def hash_bands(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of consecutive samples, salting by position so bands get different keys."""
    salted_hashes = splitmix64(
        splitmix64(signature) + np.arange(len(signature), dtype=np.uint64)
    )
    return salted_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)
