"""Hash-partitioned count tables and lookup joins that scale to billions of keys.

Rows are pre-aggregated by key on the map side to limit skew, so even a hot key that makes up a third of the corpus
reaches its shard as one row per mapper.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from starcast.llm.bundles import (
    BUNDLE_SCHEMA,
    build_bundle_table,
    shuffle_to_buckets,
    serialize_bundle,
    cogroup_buckets,
    cogroup_and_reshuffle,
    store,
    deserialize_bundles,
)
from starcast.llm.texts import as_bytes

FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _encode_keys(keys: pa.Table) -> np.ndarray:
    """Encode each distinct row as a unique integer. Integer columns are ordered by value, others by first occurrence."""
    codes = np.zeros(keys.num_rows, np.int64)
    for column in keys.columns:
        int_column = (
            column
            if pa.types.is_integer(column.type)
            else column.combine_chunks().dictionary_encode().indices
        )
        values = int_column.to_numpy()
        radix = int(values.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix >= 1 << 63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * radix + values
    return codes


def factorize_keys(keys: pa.Table) -> np.ndarray:
    """Return a dense, zero-based index (slot) for each row of ``keys``. Equal rows share a slot."""
    codes = _encode_keys(keys)
    if codes.max(initial=0) >= 16 * len(codes):
        return np.unique(codes, return_inverse=True)[1]
    is_present = np.zeros(codes.max() + 1, bool)
    is_present[codes] = True
    return np.cumsum(is_present, dtype=np.int32).take(codes) - 1


def _distinct_keys(keys: pa.Table, slots: np.ndarray) -> pa.Table:
    row_index_by_slot = np.empty(slots.max(initial=-1) + 1, np.int64)
    row_index_by_slot[slots] = np.arange(len(slots))
    return keys.take(row_index_by_slot)


def _sum_by_key(rows: pa.Table, keys: Sequence[str]) -> pa.Table:
    slots = factorize_keys(rows.select(keys))
    totals = _distinct_keys(rows.select(keys), slots)
    for name in rows.drop_columns(keys).column_names:
        values = rows[name].to_numpy()
        totals = totals.append_column(
            name, [np.bincount(slots, values).astype(values.dtype)]
        )
    return totals


def _assign_shards(rows: pa.Table, keys: Sequence[str], n_shards: int) -> pa.Table:
    hashes = np.zeros(rows.num_rows, np.uint64)
    for column in rows.select(keys).columns:
        if pa.types.is_integer(column.type):
            hashes += column.to_numpy().astype(np.uint64)
        else:
            hashes += np.fromiter(
                map(xxhash.xxh3_64_intdigest, as_bytes(column)), np.uint64
            )
        hashes *= FIBONACCI_HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return rows.append_column(
        "bucket", [(hashes % np.uint64(n_shards)).astype(np.int32)]
    )


def partial_sums(rows: pa.Table, keys: Sequence[str], n_shards: int) -> pa.Table:
    """Sum all non-key columns by key, and add each key's destination shard as ``bucket``."""
    return _assign_shards(_sum_by_key(rows, keys), keys, n_shards)


def gather_lookup_values(
    response: pa.Table | None, column_name: str, slots: np.ndarray, default: float
) -> np.ndarray:
    """Gather a column of a ``Shards.look_up`` response for each of ``slots``, using ``default`` for missing keys."""
    values = np.full(slots.max(initial=0) + 1, default)
    if response:
        values[response["slot"].to_numpy()] = response[column_name].to_numpy()
    return values.take(slots)


def _each_shard(
    batch: pa.RecordBatch, work: Callable[[int, pa.Table], pa.Table]
) -> Iterator[pa.Table]:
    for bucket, bundle in zip(
        batch["bucket"].to_pylist(), batch["bundle"], strict=True
    ):
        yield work(bucket, deserialize_bundles([bundle]))


def _build_lookup_requests(
    origin: int, rows: pa.Table, keys_of: Callable[[pa.Table], pa.Table], n_shards: int
) -> pa.Table:
    keys = keys_of(rows)
    requests = _assign_shards(
        _distinct_keys(keys, factorize_keys(keys)), keys.column_names, n_shards
    )
    slots = np.arange(requests.num_rows, dtype=np.int32)
    return requests.append_column(
        "origin", [np.full_like(slots, origin)]
    ).append_column("slot", [slots])


def _serve_lookup_requests(
    _: int, questions: pa.Table | None, entries: pa.Table | None
) -> pa.Table | None:
    if not questions or not entries:
        return None
    keys = questions.drop_columns(["origin", "slot"]).column_names
    codes = pa.array(
        _encode_keys(pa.concat_tables([entries.select(keys), questions.select(keys)]))
    )
    entry_indices = pc.index_in(codes[entries.num_rows :], codes[: entries.num_rows])
    matched = questions.select(["origin", "slot"]).filter(entry_indices.is_valid())
    values = entries.drop_columns(keys).take(entry_indices.drop_null())
    return values.append_column("slot", matched["slot"]).append_column(
        "bucket", matched["origin"]
    )


@dataclass(frozen=True)
class Shards:
    """A materialized table split into up to ``size`` bounded shards, each a ``BUNDLE_SCHEMA`` row in ``rows``."""

    rows: DataFrame
    size: int

    @classmethod
    def add_up(
        cls,
        partials: DataFrame,
        keys: Sequence[str],
        size: int,
        path: str,
        finalize: Callable[[int, pa.Table], pa.Table] = lambda _, totals: totals,
    ) -> "Shards":
        """Aggregate bundled ``partial_sums`` by key, apply ``finalize(shard, totals)`` to each shard and store the result."""

        def aggregate_shard(shard: int, shard_partials: pa.Table) -> pa.Table:
            return build_bundle_table(
                [shard],
                [serialize_bundle(finalize(shard, _sum_by_key(shard_partials, keys)))],
            )

        return cls(
            store(cogroup_buckets([partials], aggregate_shard, BUNDLE_SCHEMA), path),
            size,
        )

    def send(
        self, work: Callable[[int, pa.Table], pa.Table], n_buckets: int
    ) -> DataFrame:
        """Apply ``work(shard, rows)`` to each shard and bundle the output rows by destination ``bucket``."""
        return shuffle_to_buckets(self.rows, partial(_each_shard, work=work), n_buckets)

    def look_up(
        self, requester: "Shards", keys_of: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        """Return this table's values for the keys of each ``requester`` shard, indexed by ``factorize_keys`` ``slot``."""
        requests = requester.send(
            partial(_build_lookup_requests, keys_of=keys_of, n_shards=self.size),
            self.size,
        )
        return store(
            cogroup_and_reshuffle(
                [requests, self.rows], _serve_lookup_requests, requester.size
            )
        )
