from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from peakrisk.llm.sharding import (
    CommunicationMatrix,
    assign_shards,
    sample_hypergeometric,
    write_shards,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashes,
)


@pytest.mark.parametrize("rows, shards", [(0, 3), (2, 5), (24, 24), (1003, 7)])
def test_shards_are_balanced_and_slots_are_contiguous(spark, rows, shards):
    assignments = assign_shards(spark.range(rows), shards, block_rows=50).collect()
    expected_sizes = [
        rows // shards + (shard < rows % shards) for shard in range(shards)
    ]
    assert sorted(row.id for row in assignments) == list(range(rows))
    expected_slots = [
        (shard, slot)
        for shard, size in enumerate(expected_sizes)
        for slot in range(size)
    ]
    assert sorted(row[1:] for row in assignments) == expected_slots


def test_null_and_duplicate_rows_are_distributed_evenly(spark):
    rows = (
        [(None, text) for text in EDGE_CASE_TEXTS]
        + [(1, "copy")] * 109
        + [(2, prose(0, 200_000))]
    )
    assignments = assign_shards(
        with_clashes(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)), 4
    ).collect()
    assert Counter((row.doc_id, row.text) for row in assignments) == Counter(rows)
    assert Counter(row.shard for row in assignments) == dict.fromkeys(range(4), 30)
    assert {row.route for row in assignments} == {"other"}


def test_assignment_depends_on_seed_but_not_input_partitioning(spark, tmp_path):
    spark.range(3000, numPartitions=3).write.option("parquet.block.size", 2000).parquet(
        str(tmp_path / "rows")
    )

    def collect_assignments(seed: int, max_partition_bytes: str) -> list:
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        return sorted(
            assign_shards(
                session.read.parquet(str(tmp_path / "rows")), 4, seed=seed, stored=True
            ).collect()
        )

    baseline = collect_assignments(1, "128m")
    assert baseline == collect_assignments(1, "2k") != collect_assignments(2, "128m")
    assert np.abs(np.corrcoef(np.array(baseline).T)[0, 1:]).max() < 0.06


def test_stored_mode_rejects_filtered_input(spark, tmp_path):
    spark.range(10, numPartitions=1).write.parquet(str(tmp_path / "rows"))
    with pytest.raises(ValueError, match="unfiltered"):
        assign_shards(
            spark.read.parquet(str(tmp_path / "rows")).where("id > 3"), 2, stored=True
        )


def test_shards_are_written_in_slot_order(spark, output):
    write_shards(
        assign_shards(documents(spark, list(map(str, range(90)))), 3, block_rows=8),
        str(output),
    )
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in output.glob("shard=1/*.parquet")
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file) and sorted(
        sum(slots_per_file, [])
    ) == list(range(30))


def test_separately_sampled_matrix_rows_sum_to_exact_block_sizes():
    matrix = CommunicationMatrix(rows=103 * 10**9, block_rows=10**10, seed=4)
    counts = np.array([matrix.counts_from(source) for source in range(11)])
    assert (
        counts.sum(axis=0).tolist()
        == counts.sum(axis=1).tolist()
        == [10**10] * 10 + [3 * 10**9]
    )


def test_target_assignments_are_uniformly_distributed():
    def sample_targets(seed: int) -> tuple:
        return tuple(
            np.concatenate(
                [
                    CommunicationMatrix(5, 2, seed).targets_of(source)
                    for source in range(3)
                ]
            )
        )

    observed_counts = np.array(list(Counter(map(sample_targets, range(3000))).values()))
    # There are 5! / (2! 2! 1!) assignments; chi-squared with 29 degrees of freedom is below 58 in 999 of 1,000 runs.
    assert (
        len(observed_counts) == 30 and ((observed_counts - 100) ** 2 / 100).sum() < 58
    )


def test_samples_match_hypergeometric_mean_and_variance():
    rng = np.random.default_rng(0)
    samples = [
        sample_hypergeometric(rng, np.array([30, 70]), 60)[0] for _ in range(4000)
    ]
    assert np.mean(samples) == pytest.approx(18, abs=0.15)
    assert np.var(samples) == pytest.approx(60 * 0.3 * 0.7 * 40 / 99, rel=0.08)
