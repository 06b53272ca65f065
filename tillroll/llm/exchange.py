"""Request/response exchange between corpus blocks and shards, with bounded shuffle cost per key.

Word and n-gram statistics grow with the corpus and cannot be broadcast. Instead, a block sends each
of its distinct keys to the shard that owns it and receives a response. Blocks are stored bucketed,
so responses are shuffled to them and the blocks themselves are never shuffled.

If every block wrote to every shard, payloads would shrink to single records as both counts grow.
Each task therefore sends to at most ``FAN_OUT`` others. With more shards than that, a payload goes
to a *relay* that covers a range of shards. The relay deduplicates the keys it receives, forwards
them as if it were a single block, and routes the responses back. This keeps payloads large, and a
hot key present in every block reaches its shard at most about ``FAN_OUT`` times.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.llm.arrays import lexical_argsort, mix, run_start_mask, stable_argsort
from tillroll.llm.frames import (
    end_of_phase,
    eager_shuffle_cleanup,
    get_shuffle_partitions,
)
from tillroll.llm.parcels import (
    serialize_batch,
    serialize_segments,
    deserialize_batches,
    deserialize_segments,
)
from tillroll.llm.words import batch_by_size
from tillroll.scale.scratch import ScratchSlot, stage_bucketed

FAN_OUT = 256

# A request from a block to a shard or relay, or its response. ``parcel`` is the payload.
MESSAGE_SCHEMA = "block long, node int, parcel binary"

# Optional column that records a key's location within its block. It is not part of the key.
POINTER = "pointer"

Records = pa.RecordBatch


def store_blocks(blocks: DataFrame) -> DataFrame:
    """Materialise rows bucketed by ``block``. If that column is missing, each row gets a new id."""
    if "block" not in blocks.columns:
        blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    with eager_shuffle_cleanup(blocks.sparkSession):
        return stage_bucketed(blocks, "block")


def sort_by_first_column(records: Records) -> Records:
    """Sort records by their first column in ascending order."""
    return records.take(stable_argsort(records[0].to_numpy()))


def map_blocks(
    blocks: DataFrame, func: Callable[[pa.Table], Records], schema: str
) -> DataFrame:
    """Apply ``func`` to each block and return the resulting rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        return (
            func(pa.table(batch[i : i + 1]))
            for batch in batches
            for i in range(len(batch))
        )

    return blocks.mapInArrow(map_partition, schema)


def map_blocks_with_responses(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[pa.Table, Records], Records],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its responses, which are passed in request order."""

    def map_cogroup(block: pa.Table, messages: pa.Table) -> pa.Table:
        return pa.table(
            func(block, deserialize_batches(messages.sort_by("node")["parcel"]))
        )

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(map_cogroup, schema)
    )


def compute_hop_spans(n_shards: int) -> list[int]:
    """Return the number of shards that one receiver covers at each hop."""
    n_hops = next(n for n in range(1, 64) if FAN_OUT**n >= n_shards)
    fan_out = next(n for n in range(1, FAN_OUT + 1) if n**n_hops >= n_shards)
    return [fan_out**remaining_hops for remaining_hops in reversed(range(n_hops))]


def round_shards_for_hop(
    shard_ids: np.ndarray, n_shards: int, hop: int = 0
) -> np.ndarray:
    """Round shard ids down to a multiple of the hop's span, so all ids in a payload are equal."""
    return shard_ids - shard_ids % compute_hop_spans(n_shards)[hop]


@dataclass(frozen=True)
class Exchange:
    """Defines how requests are routed to ``shards`` shards and how the shards respond.

    A request is a record whose first column, a number below ``key_space``, is the routing key; each
    shard owns an equal range. Requests that match on all columns except ``totals`` and ``POINTER``
    are merged into one key, and ``totals`` maps each aggregated column to its reducer. If
    ``locate`` can derive the shard from the rest of a key, the first column only needs the shard
    id from ``round_shards_for_hop``, which adds no shuffle cost.

    ``answer`` takes a shard id and its sorted keys, and returns one record per key; the default
    returns their totals. If ``reply`` is given, it builds the payload to send back from one block's
    requests and their responses. Responses that are independent of other requests can be computed
    ``batch_bytes`` of payloads at a time, and by several replicas (``copies``) of each shard.
    """

    shards: int
    key_space: int
    totals: Mapping[str, np.ufunc]
    answer: Callable[[int, Records], Records] | None = None
    reply: Callable[[Records, Records], Records] | None = None
    locate: Callable[[Records], np.ndarray] | None = None
    batch_bytes: float = math.inf
    copies: int = 1

    def ask(self, block: pa.Table, requests: Records, hop: int = 0) -> Records:
        """Build a block's messages (at least one). Requests must be sorted by the first column."""
        block_id = block["block"][0].as_py()
        span = compute_hop_spans(self.shards)[hop]
        salt = int(mix(np.array([block_id + hop]))[0])
        keys_per_shard = np.uint64(-(-self.key_space // self.shards))
        shard_groups = (requests[0].to_numpy().view(np.uint64) // keys_per_shard).view(
            np.int64
        ) // span
        if not len(shard_groups):
            shard_groups = np.array([salt % self.shards // span])
        starts = np.flatnonzero(run_start_mask(shard_groups))
        nodes = shard_groups[starts] * span * self.copies + (salt >> 32) % (
            span * self.copies
        )
        return pa.record_batch(
            {
                "block": np.full(len(starts), block_id),
                "node": nodes.astype(np.int32),
                "parcel": serialize_segments(
                    requests, np.append(starts, len(requests))
                ),
            }
        )

    def respond(self, node: int, messages: pa.Table, hop: int) -> Records:
        """Build a shard's response messages for the requests it received."""
        requests = _NodeRequests(messages, self, hop)
        responses = requests.keys.select([*self.totals])
        if self.answer:
            responses = self.answer(node // self.copies, requests.keys)
        return requests.replies(responses, None if hop else self.reply)


def answered(
    exchange: Exchange, messages: DataFrame, blank: Records | None = None, hop: int = 0
) -> DataFrame:
    """Run the exchange for all blocks' request messages and return the materialised responses.

    If ``blank``, an empty request batch, is given, shards that receive no requests are also run.
    """
    spark = messages.sparkSession
    if compute_hop_spans(exchange.shards)[hop] > 1:
        return ScratchSlot().replace(
            lambda: _relay_requests(exchange, messages, blank, hop), end_of_phase
        )

    def respond(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for group in batch_by_size(
            batches, lambda batch: batch.nbytes, exchange.batch_bytes
        ):
            yield exchange.respond(key[0].as_py(), pa.Table.from_batches(group), hop)

    if blank is not None:
        node = (F.col("id") * exchange.copies).cast("int")
        empty_requests = spark.range(exchange.shards).select(
            F.lit(None), node, F.lit(serialize_batch(blank))
        )
        messages = messages.union(empty_requests)
    responses = _group_by_node(messages).applyInArrow(respond, MESSAGE_SCHEMA)
    return end_of_phase(responses.filter("block IS NOT NULL"))


def reduce_by_shard(
    exchange: Exchange, messages: DataFrame, schema: str, hop: int = 0
) -> DataFrame:
    """Apply ``answer`` to each shard's keys and return its rows without responding to blocks."""

    def forward_requests(received: pa.Table) -> pa.Table:
        relay = pa.table({"block": received["node"]})
        return pa.table(
            exchange.ask(relay, _NodeRequests(received, exchange, hop).keys, hop + 1)
        )

    def reduce_shard(key: tuple, received: pa.Table) -> pa.Table:
        return pa.table(
            exchange.answer(key[0].as_py(), _NodeRequests(received, exchange, hop).keys)
        )

    if compute_hop_spans(exchange.shards)[hop] == 1:
        return _group_by_node(messages).applyInArrow(reduce_shard, schema)
    return reduce_by_shard(
        exchange,
        _group_by_node(messages).applyInArrow(forward_requests, MESSAGE_SCHEMA),
        schema,
        hop + 1,
    )


def _group_by_node(messages: DataFrame) -> GroupedData:
    """Group by node, partitioning round-robin instead of by hash since nodes are few and large."""
    n_partitions = get_shuffle_partitions(messages.sparkSession)
    return messages.repartitionById(n_partitions, "node").groupBy("node")


def _relay_requests(
    exchange: Exchange, messages: DataFrame, blank: Records | None, hop: int
) -> DataFrame:
    """Store each relay's messages as a block, query the next hop and route the responses back."""

    def parse_requests(relay: pa.Table) -> _NodeRequests:
        received = relay.drop("block").rename_columns({"asker": "block"})
        return _NodeRequests(received, exchange, hop)

    def forward_requests(relay: pa.Table) -> pa.Table:
        return pa.table(exchange.ask(relay, parse_requests(relay).keys, hop + 1))

    def route_responses(relay: pa.Table, responses: Records) -> Records:
        return parse_requests(relay).replies(responses, None if hop else exchange.reply)

    relays = messages.selectExpr(
        "bigint(node) AS block", "block AS asker", "node", "parcel"
    )
    relays = store_blocks(
        relays.repartition(get_shuffle_partitions(messages.sparkSession), "block")
    )
    forwarded = relays.groupBy("block").applyInArrow(forward_requests, MESSAGE_SCHEMA)
    return map_blocks_with_responses(
        relays,
        answered(exchange, forwarded, blank, hop + 1),
        route_responses,
        MESSAGE_SCHEMA,
    )


class _NodeRequests:
    """The requests received by one node, and their deduplicated ``keys``."""

    def __init__(self, messages: pa.Table, exchange: Exchange, hop: int) -> None:
        messages, reducers = messages.sort_by("block"), exchange.totals
        self._askers = {
            name: messages[name].combine_chunks() for name in ("block", "node")
        }
        self._questions, self._bounds = deserialize_segments(messages["parcel"])
        key_names = [
            name
            for name in self._questions.column_names
            if name not in (*reducers, POINTER)
        ]
        if exchange.locate and compute_hop_spans(exchange.shards)[hop] > 1:
            shard_ids = round_shards_for_hop(
                exchange.locate(self._questions), exchange.shards, hop + 1
            )
            self._questions = self._questions.set_column(
                0, key_names[0], pa.array(shard_ids)
            )
        key_columns = [_encode_as_numeric(self._questions[name]) for name in key_names]
        order = lexical_argsort(key_columns)
        is_run_start = run_start_mask(*(column[order] for column in key_columns))
        self._key_of = np.empty_like(order)
        self._key_of[order] = np.cumsum(is_run_start) - 1

        starts = np.flatnonzero(is_run_start)
        self.keys = self._questions.select(key_names).take(order[starts])
        for name, reducer in reducers.items():
            total = reducer.reduceat(self._questions[name].to_numpy()[order], starts)
            self.keys = self.keys.append_column(name, pa.array(total))

    def replies(
        self,
        responses: Records,
        build_reply: Callable[[Records, Records], Records] | None,
    ) -> Records:
        """Build the messages to return to the requesting blocks, given one response per key."""
        responses = responses.take(self._key_of)
        if build_reply is None:
            payloads = serialize_segments(responses, self._bounds)
        else:
            segments = map(slice, self._bounds, self._bounds[1:])
            payloads = [
                serialize_batch(
                    build_reply(self._questions[segment], responses[segment])
                )
                for segment in segments
            ]
        return pa.record_batch({**self._askers, "parcel": payloads})


def _encode_as_numeric(column: pa.Array) -> np.ndarray:
    is_binary = pa.types.is_binary(column.type)
    return (column.dictionary_encode().indices if is_binary else column).to_numpy()
