import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, sort_rows
from touchline.llm.sharding import FeistelPermutation, assign_shards, write_shards

ROWS = (
    [(n * 3, f"text {n % 7}") for n in range(200)]
    + EDGE_CASE_ROWS
    + [(1, "long " * 400_000)]
)


@given(st.integers(0, 3000), st.integers(-(2**63), 2**63))
def test_feistel_permutation_is_invertible(size, seed):
    permutation = FeistelPermutation(size, seed)
    positions = permutation.apply(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert permutation.invert(positions).tolist() == list(range(size))


def test_feistel_permutations_are_uncorrelated_and_support_large_domains():
    first, second = (
        FeistelPermutation(10_000, seed).apply(np.arange(10_000)) for seed in (0, 1)
    )
    assert (
        np.abs(np.corrcoef([np.arange(10_000), first, second]) - np.eye(3)).max() < 0.04
    )
    large_permutation = FeistelPermutation(2**62 + 1)
    indices = np.array([0, 2**40, 2**62])
    assert (
        large_permutation.invert(large_permutation.apply(indices)).tolist()
        == indices.tolist()
    )
    with pytest.raises(ValueError, match="range"):
        FeistelPermutation(5).apply(np.array([5]))


def reference_shuffle_position(index, size, seed):
    """Apply the Feistel permutation in pure Python, using SplitMix64 for the round keys and round function."""

    def mix64(value):
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value %= 2**64
            value = (value ^ value >> shift) * multiplier
        return value

    modulus = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    while True:
        left, right = divmod(index, modulus)
        for round_number in range(1, 7):
            left, right = (
                right,
                left
                ^ mix64(right + mix64(round_number * 0x9E3779B97F4A7C15 + seed))
                % modulus,
            )
        if (index := right * modulus + left) < size:
            return index


def test_shard_and_slot_match_permuted_row_number(spark):
    sharded = assign_shards(make_corpus(spark, ROWS), 7, seed=3)
    rows = sorted(sharded.collect(), key=lambda row: row.row_number)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    positions = [
        reference_shuffle_position(index, len(ROWS), 3) for index in range(len(ROWS))
    ]
    assert [(row.slot, row.shard) for row in rows] == [
        divmod(position, 7) for position in positions
    ]
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(ROWS)
    assert all(
        row["odd.name"] == {1: "odd.name"} and row["place"] == {1: "place"}
        for row in rows
    )


def test_shard_assignments_are_independent_of_input_order_and_partitioning(
    spark, configure
):
    def collect_assignments(rows, n_partitions):
        return sort_rows(
            assign_shards(make_corpus(spark, rows, n_partitions), 5)
            .select("text", "shard", "slot")
            .collect()
        )

    expected = collect_assignments(ROWS, 1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert collect_assignments(ROWS[::-1], 4) == expected


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(make_corpus(spark, ROWS), 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(ROWS[shard::3])))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_corpus(spark, []), 4).collect() == []
