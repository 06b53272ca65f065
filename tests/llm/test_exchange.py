"""Multi-hop request/response routing, and request size as the shard count grows."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_rows_equal, physical_plan
from tillroll.llm.exchange import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    Exchange,
    answered,
    map_blocks,
    round_shards_for_hop,
    compute_hop_spans,
    store_blocks,
    map_blocks_with_responses,
)
from tillroll.llm.parcels import deserialize_batches


def block(block_id: int) -> pa.Table:
    return pa.table({"block": [block_id]})


def test_responses_preserve_request_order_across_two_relays(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.exchange.FAN_OUT", 3)
    exchange = Exchange(shards=20, key_space=100, totals={"count": np.add})
    assert compute_hop_spans(20) == [9, 3, 1]

    def get_keys(row: pa.Table) -> np.ndarray:
        return (
            np.arange(0, 100, step) if (step := row["id"][0].as_py()) else np.arange(0)
        )

    def build_requests(row: pa.Table) -> pa.RecordBatch:
        keys = get_keys(row)
        return exchange.ask(
            row, pa.record_batch({"key": keys, "count": np.ones_like(keys)})
        )

    def add_key_column(row: pa.Table, responses: pa.RecordBatch) -> pa.RecordBatch:
        return responses.add_column(0, "key", pa.array(get_keys(row)))

    blocks = store_blocks(spark.range(30))
    responses_df = answered(
        exchange, map_blocks(blocks, build_requests, MESSAGE_SCHEMA)
    )
    actual_df = map_blocks_with_responses(
        blocks, responses_df, add_key_column, "key long, count long"
    )
    assert (
        physical_plan(actual_df).count("Exchange") == 1
    ), "only the answers should travel"
    key_counts = Counter(key for step in range(1, 30) for key in range(0, 100, step))
    assert_rows_equal(
        actual_df, [(key, key_counts[key]) for key in key_counts.elements()]
    )


def test_bytes_per_ngram_with_relays_do_not_exceed_single_hop():
    rng = np.random.default_rng(0)
    ngrams = np.unique(np.minimum(rng.zipf(1.2, (300_000, 3)), 2**24), axis=0)

    def measure_bytes_per_ngram(num_shards: int) -> float:
        shard_ids = round_shards_for_hop(
            rng.integers(0, num_shards, len(ngrams)), num_shards
        )
        records = pa.record_batch([shard_ids, *ngrams.T], ["shard", *"abc"]).sort_by(
            "shard"
        )
        messages = Exchange(num_shards, num_shards, {}).ask(block(0), records)
        assert (
            len(messages) <= FAN_OUT
            and deserialize_batches(messages["parcel"]) == records
        )
        return messages.nbytes / len(ngrams)

    single_hop_bytes = measure_bytes_per_ngram(FAN_OUT)
    assert all(
        measure_bytes_per_ngram(num_shards) <= single_hop_bytes
        for num_shards in (10_000, 10_000_000)
    )


@pytest.mark.parametrize("shards", [17, 4000])
def test_hot_key_requests_per_task_are_at_most_twice_the_fan_out(monkeypatch, shards):
    monkeypatch.setattr("tillroll.llm.exchange.FAN_OUT", 16)
    exchange = Exchange(shards, shards, {})
    request_batch = pa.record_batch({"key": [11]})
    senders = [index << 33 for index in range(shards)]
    for hop in range(len(compute_hop_spans(shards))):
        senders = Counter(
            exchange.ask(block(n), request_batch, hop)["node"][0].as_py()
            for n in senders
        )
        assert max(senders.values()) <= 2 * 16
    assert list(senders) == [11]
