"""Tests for sharding by rendezvous hashing: balance, key movement on resharding and file output."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

from tallyard.llm import queries
from tallyard.llm.sharding import moves, read_shards, assign_shard, write_shards
from tests.llm.corpus import row_multiset, documents, edge_case_rows
from tests.support.sessions import LARGE_DATA_CONF, create_isolated_session


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots


def test_key_distribution_is_proportional_to_shard_weights(spark):
    counts_df = (
        spark.range(80_000)
        .groupBy(assign_shard("id", {0: 1, 5: 2, 9: 5}).alias("shard"))
        .count()
    )
    assert dict(counts_df.collect()) == pytest.approx(
        {0: 10_000, 5: 20_000, 9: 50_000}, rel=0.03
    )


def test_resharding_moves_keys_only_into_or_out_of_changed_shard(spark):
    keys_df = spark.range(17_000)
    assert row_multiset(moves(keys_df, "id", 16, 17), "new_shard") == pytest.approx(
        {(16,): 1000}, rel=0.1
    )
    assert set(row_multiset(moves(keys_df, "id", 3, {0: 1, 2: 1}), "shard")) == {(1,)}
    assert set(
        row_multiset(moves(keys_df, "id", 3, {0: 1, 1: 1, 2: 3}), "new_shard")
    ) == {(2,)}


@pytest.mark.parametrize("shards", [0, {1: 0}, {1: float("nan")}])
def test_rejects_invalid_shard_config(shards):
    with pytest.raises(ValueError):
        assign_shard("id", shards)


def test_all_sample_documents_are_sharded(spark, sample_dir, sample_documents):
    rows = queries.document_shards(spark, sample_dir).collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(16))
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
    texts = [(doc_id, text.encode()) for doc_id, text, _ in sample_documents]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert sorted(row[:3] for row in rows) == sorted(expected)


def test_round_trip_preserves_edge_case_and_hot_key_rows(spark, tmp_path):
    session = create_isolated_session(
        spark, LARGE_DATA_CONF | {"spark.sql.files.maxRecordsPerFile": "9"}
    )
    rows = edge_case_rows() + [(7, f"text {i}", "a") for i in range(90)]
    write_shards(
        documents(session, rows, clashing=True), f"{tmp_path}/shards", "doc_id", 4
    )
    written_df = read_shards(session, f"{tmp_path}/shards")
    assert_contiguous_slots(written_df.collect())
    assert row_multiset(written_df, "doc_id", "text", "source") == Counter(rows)
    assert set(row_multiset(written_df, "file", "before", "count", "`a.b`")) == {
        ("extra",) * 4
    }


def test_empty_table(spark, tmp_path):
    write_shards(documents(spark, []), f"{tmp_path}/shards", "doc_id", 4)
    assert (
        read_shards(spark, f"{tmp_path}/shards")
        .select("text", "shard", "slot")
        .collect()
        == []
    )
