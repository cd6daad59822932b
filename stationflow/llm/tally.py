"""Corpus-wide aggregation for keys that are as numerous as words, such as windows and shingles.

One Spark row per key would be several times larger than the text itself. Instead:

1. Documents are hash-partitioned into evenly sized blocks. Each block pre-aggregates its keys and
   sends them in packets to their buckets. Even a hot key reaches its bucket only once per block.
2. Each bucket merges the partial aggregates. It responds to a block only for keys whose global
   total differs from the block's partial aggregate, which is rare.
3. Each block extracts its keys again and updates their totals from the responses.

The bucket count grows with the corpus, so sending one packet per bucket would eventually mean one
key per packet. Each task therefore sends at most `FAN_OUT` packets, and keys are repacked over as
many hops as needed.

A key is a 64-bit hash, and a second, independent hash selects its bucket. Keys can only collide
within one block or bucket. Each holds about a million keys regardless of corpus size, so the
collision probability stays near 1e-13 per key.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from stationflow.llm.arrays import (
    lengths_to_offsets,
    factorize,
    from_binary_array,
    release_memory,
    to_binary_array,
)
from stationflow.llm.corpus import share_count, staged
from stationflow.llm.words import Words

BLOCK_BYTES = 4 * 2**20
_BLOCKS_PER_BUCKET = 1.5

# Gives about 80 keys per packet. One hop handles 32 GiB of text, and two handle 256 TiB.
FAN_OUT = 2**13

_PACKET_SCHEMA = "receiver int, tickets binary, keys binary, figures binary"


@dataclass(frozen=True)
class Occurrences:
    """The key occurrences in a block.

    Each has a document row index (`owners`), a bucket hash (`routes`) and a value to aggregate
    (`figures`).
    """

    words: Words
    owners: np.ndarray
    keys: np.ndarray
    routes: np.ndarray
    figures: np.ndarray


def map_with_key_totals(
    texts: DataFrame,
    extract_keys: Callable[[pa.Table], Occurrences],
    combine: np.ufunc,
    finalize: Callable[[pa.Table, Occurrences, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Map blocks of documents to rows of `schema` using the corpus-wide total of each key.

    `extract_keys` receives a block sorted by `doc_id`. `finalize` receives the block, its
    occurrences, and two per-occurrence arrays: the key's values aggregated over the corpus with
    `combine`, and whether this is the key's first occurrence in the block.
    """
    n_blocks = share_count(texts, BLOCK_BYTES)
    n_buckets = math.ceil(n_blocks / _BLOCKS_PER_BUCKET)
    network = _ButterflyNetwork.between(n_blocks)
    blocks = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int")
    )

    def aggregate_block(block: pa.Table) -> pa.Table:
        release_memory()
        occurrences = extract_keys(block.sort_by("doc_id"))
        _, is_first, totals = _reduce_by_key(
            occurrences.keys, occurrences.figures, combine
        )
        buckets = ((occurrences.routes[is_first] >> 24) % n_buckets).astype(np.int32)
        return network.send(
            block["block"][0], buckets, occurrences.keys[is_first], totals
        )

    def merge_partials(packets: pa.Table) -> pa.Table:
        senders, keys, values = _unpack_packets(packets)
        codes, _, totals = _reduce_by_key(keys, values, combine)
        is_changed = totals[codes] != values
        return network.send(
            packets["receiver"][0],
            senders[is_changed],
            keys[is_changed],
            totals[codes[is_changed]],
        )

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        release_memory()
        block = block.sort_by("doc_id")
        occurrences = extract_keys(block)
        _, keys, global_totals = _unpack_packets(responses)
        n_local = len(occurrences.keys)
        codes, is_first, totals = _reduce_by_key(
            np.append(occurrences.keys, keys),
            np.append(occurrences.figures, global_totals),
            combine,
        )
        totals[codes[n_local:]] = global_totals
        return finalize(block, occurrences, totals[codes[:n_local]], is_first[:n_local])

    partials = network.deliver(
        blocks.groupBy("block").applyInArrow(aggregate_block, _PACKET_SCHEMA)
    )
    responses = staged(
        network.deliver(
            partials.groupBy("receiver").applyInArrow(merge_partials, _PACKET_SCHEMA)
        )
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("receiver"))
    return cogrouped.applyInArrow(finalize_block, schema)


def _reduce_by_key(
    keys: np.ndarray, figures: np.ndarray, combine: np.ufunc
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the factorized key codes, a first-occurrence mask, and the total for each code."""
    codes, is_first = factorize(keys)
    totals = figures[is_first]
    combine.at(totals, codes[~is_first], figures[~is_first])
    return codes, is_first, totals


@dataclass(frozen=True)
class _ButterflyNetwork:
    """A butterfly network of `radix ** hops` nodes, each sending at most `radix` packets.

    An entry's routing address (in `tickets`) starts as its destination. Each hop swaps one digit
    between the address and the current node id, so on arrival the address identifies the source
    node and can be used to route the response.
    """

    radix: int
    hops: int

    @classmethod
    def between(cls, n_nodes: int) -> _ButterflyNetwork:
        hops = next(n for n in count(1) if FAN_OUT**n >= n_nodes)
        return cls(next(n for n in count(1) if n**hops >= n_nodes), hops)

    def send(
        self,
        sender: pa.Scalar,
        tickets: np.ndarray,
        keys: np.ndarray,
        figures: np.ndarray,
        hop=0,
    ) -> pa.Table:
        """Pack the entries at node `sender` into one packet per next-hop node."""
        node, stride = sender.as_py(), self.radix**hop
        node_digit = node // stride % self.radix
        digits = (tickets // stride % self.radix).astype(np.min_scalar_type(self.radix))
        order = np.argsort(digits, kind="stable")
        unique_digits, lengths = np.unique(digits, return_counts=True)
        node_deltas = (unique_digits.astype(np.int32) - node_digit) * stride
        bounds = lengths_to_offsets(lengths)
        return pa.table(
            {
                "receiver": node + node_deltas,
                "tickets": _compress(
                    tickets[order] - np.repeat(node_deltas, lengths), bounds
                ),
                "keys": to_binary_array(keys[order], bounds),
                "figures": _compress(figures[order], bounds),
            }
        )

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Relay packets over the remaining hops until each is addressed to its destination."""

        def relay(packets: DataFrame, hop: int) -> DataFrame:
            return packets.groupBy("receiver").applyInArrow(
                lambda received: self.send(
                    received["receiver"][0], *_unpack_packets(received), hop
                ),
                _PACKET_SCHEMA,
            )

        return reduce(relay, range(1, self.hops), packets)


def _unpack_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the routing address, key and value of every entry in the packets."""
    keys, bounds = from_binary_array(packets["keys"], np.uint64)
    addresses = _decompress(packets["tickets"], bounds, np.int32)
    return addresses, keys, _decompress(packets["figures"], bounds, np.int64)


def _compress(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode, byte-shuffle and compress the values of each packet.

    Adjacent values are similar, so their deltas compress well.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    width = values.itemsize
    deltas = (
        np.diff(values[start:end], prepend=values.dtype.type(0))
        for start, end in pairwise(bounds)
    )
    byte_planes = (
        delta.view(np.uint8).reshape(-1, width).T.tobytes() for delta in deltas
    )
    return pa.array(map(compress, byte_planes), pa.binary())


def _decompress(column: pa.ChunkedArray, bounds: np.ndarray, dtype: type) -> np.ndarray:
    values = np.empty(bounds[-1], dtype)
    decompress = zstandard.ZstdDecompressor().decompress
    for (start, end), compressed in zip(pairwise(bounds), column.to_pylist()):
        byte_planes = np.frombuffer(decompress(compressed), np.uint8).reshape(
            values.itemsize, -1
        )
        values[start:end] = byte_planes.T.copy().view(dtype).cumsum()
    return values
