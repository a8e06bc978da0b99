"""Uniform random shuffling into exactly sized shards, using a hypergeometric communication matrix.

The input and output are both split into equal-sized blocks. In a uniform permutation, the row counts sent from each
source block to each target block follow a multivariate hypergeometric distribution. Sampling that matrix, permuting
within source blocks, exchanging rows and permuting within target blocks therefore makes every permutation equally
likely (Gustedt, "Efficient sampling of random permutations", 2008), with one shuffle and no global sort.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakrisk.llm.batches import lengths_to_offsets, unique_column_name
from peakrisk.storage import materialize


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, num_draws: int
) -> np.ndarray:
    """Draw ``num_draws`` items without replacement from the ``population`` counts and return the count per category.

    NumPy's built-in sampler is limited to a billion items. This one selects each item with a Bernoulli trial, then
    corrects any surplus or shortfall the same way. Every step treats all items equally, so the sample is uniform.
    """
    sampled = np.zeros_like(population)
    while shortfall := num_draws - int(sampled.sum()):
        pool = population - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts sent from each source block to each target block.

    The full matrix is never materialized; each task computes only the matrix rows it needs.
    """

    rows: int
    block_rows: int
    seed: int

    def counts_from(self, source: int) -> np.ndarray:
        """Return the number of rows that block ``source`` sends to each target block.

        Target capacity is repeatedly split between two halves of the source range until only ``source`` remains. Each
        split is seeded by its range, so all tasks and retries see the same matrix.
        """
        capacity = np.diff(np.arange(0, self.rows, self.block_rows), append=self.rows)
        low, high = 0, len(capacity)
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = sample_hypergeometric(
                rng, capacity, (mid - low) * self.block_rows
            )
            low, high, capacity = (
                (low, mid, left_counts)
                if source < mid
                else (mid, high, capacity - left_counts)
            )
        return capacity

    def targets_of(self, source: int) -> np.ndarray:
        """Randomly assign a target block to each row of block ``source``, according to :meth:`counts_from`."""
        counts = self.counts_from(source)
        rng = np.random.default_rng([self.seed, source, source + 1])
        return rng.permutation(np.repeat(np.arange(len(counts)), counts))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    stored: bool = False,
    block_rows: int | None = None,
) -> DataFrame:
    """Add ``shard`` (0-based) and ``slot`` (consecutive from 0 within each shard) in uniformly random order.

    Shard sizes differ by at most one row, with the larger shards first. Assignment ignores column values, so nulls and
    duplicates are distributed like any other rows. If there are fewer rows than shards, the last shards are empty.

    Rows are identified by their position in a Parquet file, which is stable across task retries. The input is first
    materialized to shared storage, unless ``stored`` indicates that it is an unfiltered Parquet scan. The same files
    and seed give the same result on any cluster. Blocks are independent of shards, so a few large shards still use many
    tasks. By default, the number of blocks is on the order of the number of rows per block.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    df = df if stored else materialize(df)
    metadata = df.metadataColumn("_metadata")
    file_hashes, file_offsets = _index_input_files(df, metadata)
    total_rows = int(file_offsets[-1])
    matrix = CommunicationMatrix(
        total_rows, block_rows or max(256, 2 * isqrt(total_rows)), seed
    )

    temp_col = unique_column_name(df, "route")
    routed = df.withColumn(
        temp_col, _assign_target_block(matrix, file_hashes, file_offsets, metadata)
    )
    row_id = F.col(temp_col)["serial"]
    target = F.col(temp_col)["target"]
    block_window = Window.partitionBy(target).orderBy(
        F.xxhash64(F.lit(seed), row_id), row_id
    )
    permuted = routed.withColumn(
        temp_col, target * matrix.block_rows + F.row_number().over(block_window) - 1
    )
    return permuted.withColumns(
        _shard_and_slot(F.col(temp_col), total_rows, num_shards)
    ).drop(temp_col)


def write_shards(df: DataFrame, folder: str) -> None:
    """Write the output of :func:`assign_shards` to a new folder, partitioned by shard with each file sorted by slot."""
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def _index_input_files(
    df: DataFrame, metadata: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the path hashes and cumulative row offsets of the input files, ordered by path.

    This collects only one entry per file, like the file listing that Spark already holds.
    """
    positions = df.select(
        metadata["file_path"].alias("path"), metadata["row_index"].alias("index")
    )
    file_stats = positions.groupBy("path").agg(
        F.count("*").alias("rows"), (F.max("index") + 1).alias("end")
    )
    files = file_stats.withColumn("file", F.xxhash64("path")).toArrow().sort_by("path")
    if not files["rows"].equals(files["end"]):
        raise ValueError(
            "These rows are not an unfiltered read of Parquet files; leave out stored=True."
        )
    return files["file"].to_numpy(), lengths_to_offsets(files["rows"].to_numpy())


def _assign_target_block(
    matrix: CommunicationMatrix,
    file_hashes: np.ndarray,
    file_offsets: np.ndarray,
    metadata: Column,
) -> Column:
    """Return a struct column with each row's global input index (``serial``) and ``target`` block."""
    hash_order = np.argsort(file_hashes)

    def route_rows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        cached_source, cached_targets = None, None
        for file_hash, row_index in batches:
            row_ids = (
                file_offsets[
                    hash_order[
                        np.searchsorted(file_hashes, file_hash, sorter=hash_order)
                    ]
                ]
                + row_index.to_numpy()
            )
            sources, offsets = np.divmod(row_ids, matrix.block_rows)
            targets = np.empty_like(row_ids)
            for source in np.unique(sources).tolist():
                if source != cached_source:
                    cached_source = source
                    cached_targets = matrix.targets_of(source)
                targets[sources == source] = cached_targets[offsets[sources == source]]
            yield pa.StructArray.from_arrays([row_ids, targets], ["serial", "target"])

    return F.arrow_udf(route_rows, "serial bigint, target bigint")(
        F.xxhash64(metadata["file_path"]), metadata["row_index"]
    )


def _shard_and_slot(
    position: Column, total_rows: int, num_shards: int
) -> dict[str, Column]:
    """Map a permuted position to its shard and slot. Shards are contiguous ranges, so a block spans few shards."""
    base_size, remainder = divmod(total_rows, num_shards)
    large_shard = F.floor(position / (base_size + 1))
    shard = F.when(large_shard < remainder, large_shard).otherwise(
        F.floor((position - remainder) / max(base_size, 1))
    )
    return {
        "shard": shard.cast("int"),
        "slot": position - shard * base_size - F.least(shard, F.lit(remainder)),
    }
