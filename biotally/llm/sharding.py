"""Shuffle rows uniformly at random into shards of exact sizes using a communication matrix.

The number of rows each input partition sends to each shard is sampled first, from the distribution
of these counts under a uniform permutation (Gustedt, 2003). Each partition is then permuted and
split according to its matrix row, the splits are exchanged, and each shard is permuted again.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.functions.arrays import bisect_right
from biotally.llm.corpus import unpack_row, pack_row
from biotally.operators.sequences import (
    CHUNKS_PER_TASK,
    ChunkedOrder,
    with_partition_positions,
)
from biotally.session import get_shuffle_partitions
from biotally.storage import create_literal_df, materialize, write_parquet

# The matrix is broadcast, so input partitions are coalesced to keep it within this many entries.
MAX_MATRIX_ENTRIES = 2**21

# NumPy's hypergeometric sampler only supports populations below this size.
_NUMPY_POPULATION_LIMIT = 10**9


def _sample_hypergeometric(
    n_good: int, n_bad: int, n_draws: int, rng: np.random.Generator
) -> int:
    """Draw one hypergeometric sample for any population size, using consecutive PMF ratios."""
    mean = n_draws * n_good // (n_good + n_bad)
    # By Hoeffding's bound, the tail probability beyond this radius is below double precision.
    radius = int(6 * min(n_draws, n_good, n_bad) ** 0.5) + 1
    values = np.arange(
        max(0, n_draws - n_bad, mean - radius), min(n_draws, n_good, mean + radius) + 1
    )
    k = values[:-1].astype(float)
    log_ratios = np.log(
        (n_good - k) * (n_draws - k) / ((k + 1) * (n_bad - n_draws + k + 1))
    )
    log_weights = np.concatenate([[0.0], np.cumsum(log_ratios)])
    weights = np.exp(log_weights - log_weights.max())
    return int(rng.choice(values, p=weights / weights.sum()))


def _sample_group_counts(
    counts: np.ndarray, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-group counts for a sample of ``n_draws`` rows drawn without replacement."""
    if counts.sum() < _NUMPY_POPULATION_LIMIT:
        return rng.multivariate_hypergeometric(counts, n_draws)
    if len(counts) == 1:
        return np.array([n_draws])
    left, right = np.array_split(counts, 2)
    left_draws = _sample_hypergeometric(int(left.sum()), int(right.sum()), n_draws, rng)
    return np.concatenate(
        [
            _sample_group_counts(left, left_draws, rng),
            _sample_group_counts(right, n_draws - left_draws, rng),
        ]
    )


def sample_communication_matrix(
    partition_sizes: list[int], num_shards: int, seed: int
) -> np.ndarray:
    """Sample row counts by partition and shard. Remainder rows go to the first shards, one each."""
    rng = np.random.default_rng(seed)
    unassigned_counts = np.array(partition_sizes, dtype=np.int64)
    base_size, remainder = divmod(int(unassigned_counts.sum()), num_shards)
    matrix = np.zeros((len(unassigned_counts), num_shards), dtype=np.int64)
    for shard in range(num_shards):
        matrix[:, shard] = _sample_group_counts(
            unassigned_counts, base_size + (shard < remainder), rng
        )
        unassigned_counts -= matrix[:, shard]
    return matrix


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a position ``slot`` within it, both contiguous from 0.

    Shard sizes differ by at most one, and every permutation is equally likely. Assignment does not
    depend on row content, so nulls, long texts and duplicates are treated like any other row. With
    fewer rows than shards, the last shards are empty. The result is deterministic for a given seed
    as long as the input partitioning and row order are unchanged.

    Rows are materialized once and shuffled over the network once. Each shard is permuted by
    multiple tasks in parallel.
    """
    if not 1 <= num_shards <= MAX_MATRIX_ENTRIES:
        raise ValueError(f"shards must be between 1 and {MAX_MATRIX_ENTRIES}")
    spark = df.sparkSession
    sort_key = F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("lot")
    keyed = df.coalesce(MAX_MATRIX_ENTRIES // num_shards).select(pack_row(), sort_key)
    permuted = materialize(
        with_partition_positions(keyed.sortWithinPartitions("lot")).drop("lot")
    )

    partition_counts = sorted(permuted.groupBy("partition").count().collect())
    matrix = sample_communication_matrix(
        [count for _, count in partition_counts], num_shards, seed
    )
    split_points = zip(
        (partition for partition, _ in partition_counts), matrix.cumsum(axis=1).tolist()
    )
    split_plan = create_literal_df(
        spark, split_points, "partition int, cuts array<long>"
    )
    assigned = permuted.join(F.broadcast(split_plan), "partition").select(
        "row",
        bisect_right(F.col("cuts"), F.col("place"), num_shards).alias("shard"),
        F.xxhash64(F.lit(seed), "partition", "place").alias("lot"),
    )

    # The sort keys are uniformly distributed, so their high bits split a shard into even chunks.
    chunk_bits = (
        CHUNKS_PER_TASK * get_shuffle_partitions(spark) // num_shards + 1
    ).bit_length()
    order = ChunkedOrder(["shard"], "lot", F.shiftright("lot", 64 - chunk_bits))
    numbered = order.running_sum(assigned, filled=F.lit(1))
    return unpack_row(numbered, shard=F.col("shard"), slot=F.col("filled") - 1)


def write_shards(df: DataFrame, path: str) -> None:
    """Write ``shuffle_into_shards`` output to a new table partitioned by shard, files sorted by slot."""
    write_parquet(df.sortWithinPartitions("shard", "slot"), path, partitionBy="shard")
