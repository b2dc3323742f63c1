"""Near-duplicate detection with SimHash (Charikar 2002) and pigeonhole blocking (Manku, Jain and Das Sarma 2007).

Fingerprints within Hamming distance ``d`` differ in at most ``d`` of their blocks, so they match on some combination
of all but ``d`` blocks. Distinct fingerprints are self-joined on each combination, verified by distance, and grouped
into connected components. No match is missed, and a group of any size emits about one edge per member.

Near duplicates cause bucket skew. A skewed bucket is split into tiles of bounded size, and no task compares more than
two tiles. A bucket that would need many tiles is first subdivided by blocking again on the bits where its members may
still differ.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import nested_literal
from tablemend.llm.components import connected_components
from tablemend.llm.hamming import find_spanning_edges
from tablemend.llm.survivors import (
    mark_survivors,
    join_key_columns,
    filter_survivors,
    materialize_with_row_id,
)
from tablemend.llm.texts import DOC_ID, SLICE_BYTES, map_texts
from tablemend.plans.lookup import lookup_join
from tablemend.session import get_shuffle_partition_count
from tablemend.sources.storage import stage

FINGERPRINT_BITS = 64
HASH_SEED = 42
MIN_TILE_ROWS = 2048
MAX_TILE_ROWS = 250_000
# Each row of a tiled bucket is replicated once per tile, so tiles grow to MAX_TILE_ROWS before their count exceeds
# TYPICAL_TILE_COUNT. Above MAX_TILES, splitting the bucket into further blocks is cheaper.
TYPICAL_TILE_COUNT = 4
MAX_TILES = 16
# Approximate cost of shuffling and sorting one row, measured in pair comparisons.
PAIRS_PER_SHUFFLED_ROW = 100

_SAMPLES_PER_TILE = 32
_MAX_MATCHING_BLOCKS = 6
_WHITE_SPACE = re.compile(rb"\s|\Z")


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the SimHash of each text as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the XXH64 hash of more
    than half the shingles. A text with too few words is a single shingle, and one with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(content, shingle_words) for content in contents],
            pa.int64(),
        )

    return map_texts(fingerprint_batch, "long")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` for each document.

    A group is a connected component whose edges span at most ``max_distance`` bits. ``component_id`` is its smallest
    id, or null if all its ids are null. Exactly one row per group is kept, even with duplicate rows. Null and blank
    texts have fingerprint zero and are matched normally. Other columns are ignored, and empty input gives no rows.
    """
    hex_fingerprint = F.lower(F.lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0")).alias(
        "fingerprint"
    )
    marked = _mark_near_duplicates(docs, shingle_words, max_distance)
    return marked.select(
        DOC_ID,
        hex_fingerprint,
        F.col("keep_id").alias("component_id"),
        "group_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as kept, with their columns unchanged."""
    return filter_survivors(
        docs, _mark_near_duplicates(docs, shingle_words, max_distance)
    )


def build_fingerprint_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all pairs within ``max_distance``.

    ``nodes`` must be a materialized table of distinct ``node`` values.
    """
    masks = build_block_masks(
        _cheapest_block_count(nodes.count(), max_distance), max_distance
    )
    bucketed = _assign_buckets(
        nodes, nested_literal(_to_signed_int64(masks), "array<long>")
    )
    while True:
        skewed_buckets = stage(_find_skewed_buckets(bucketed), "crowded-buckets")
        to_split = skewed_buckets.filter(
            f"n_tiles > {MAX_TILES} AND bit_count(~mask) > {max_distance}"
        )
        if to_split.isEmpty():
            break
        refined = to_split.select("bucket", _refine_masks(max_distance).alias("finer"))
        bucketed = _assign_buckets(
            lookup_join(bucketed, refined, ["bucket"]),
            F.coalesce("finer", F.array("mask")),
        )
    tiled = _split_into_tile_pairs(bucketed, skewed_buckets.drop("mask"))
    ordered = tiled.repartition(
        get_shuffle_partition_count(nodes.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    return ordered.mapInArrow(partial(_join_buckets, max_distance), "a long, b long")


def build_block_masks(n_blocks: int, max_distance: int) -> list[int]:
    """Return a bitmask for each combination of ``n_blocks - max_distance`` blocks."""
    bounds = [FINGERPRINT_BITS * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    return [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]


def _mark_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits")
    doc_index = materialize_with_row_id(
        docs.select(*join_key_columns(), fingerprint(shingle_words).alias("node"))
    )
    nodes = stage(doc_index.select("node").distinct(), "fingerprints")
    components = connected_components(build_fingerprint_edges(nodes, max_distance))
    grouped = lookup_join(doc_index, components, ["node"]).withColumn(
        "name", F.coalesce("name", "node")
    )
    return mark_survivors(grouped, ["round", "name"])


def _cheapest_block_count(n_nodes: int, max_distance: int) -> int:
    """Return the lowest-cost block count. More blocks mean more replication but longer keys and fewer collisions."""

    def estimate_cost(n_blocks: int) -> float:
        expected_collisions = n_nodes / 2 ** (
            FINGERPRINT_BITS * (n_blocks - max_distance) / n_blocks
        )
        return math.comb(n_blocks, max_distance) * (
            PAIRS_PER_SHUFFLED_ROW + expected_collisions / 2
        )

    return min(
        range(
            max_distance + 1,
            min(max_distance + _MAX_MATCHING_BLOCKS, FINGERPRINT_BITS) + 1,
        ),
        key=estimate_cost,
    )


def _to_signed_int64(values: list[int]) -> list[int]:
    return np.array(values, np.uint64).view(np.int64).tolist()


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    """Emit each ``node`` once per mask, bucketed by its parent bucket (if any), the mask and the masked bits."""
    parent_keys = ["bucket"] if "bucket" in df.columns else []
    bucket = F.xxhash64(*parent_keys, "mask", F.col("node").bitwiseAND(F.col("mask")))
    return df.withColumn("mask", F.explode(masks)).select(
        bucket.alias("bucket"), "mask", "node"
    )


def _find_skewed_buckets(df: DataFrame) -> DataFrame:
    """Return skewed buckets and their tile counts. Sizes only affect how work is split, so sampling is sufficient."""
    stride = math.ceil(MIN_TILE_ROWS / _SAMPLES_PER_TILE)
    sample = df.filter(F.pmod(F.xxhash64(F.lit("probe"), "node"), F.lit(stride)) == 0)
    max_tiles, min_tiles = (
        F.ceil(F.count("*") * stride / tile_rows)
        for tile_rows in (MIN_TILE_ROWS, MAX_TILE_ROWS)
    )
    n_tiles = F.greatest(min_tiles, F.least(max_tiles, F.lit(TYPICAL_TILE_COUNT)))
    return (
        sample.groupBy("bucket", "mask")
        .agg(n_tiles.alias("n_tiles"))
        .filter("n_tiles > 2")
    )


def _refine_masks(max_distance: int) -> Column:
    """Split the unmasked bits round-robin into ``max_distance + 1`` blocks and return ``mask`` extended by each."""
    free_bits = f"filter(transform(sequence(0, {FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place)), bit -> (bit & mask) = 0)"
    block = f"filter({free_bits}, (bit, rank) -> rank % {max_distance + 1} = number)"
    extended_mask = f"aggregate({block}, mask, (bits, bit) -> bits | bit)"
    return F.expr(f"transform(sequence(0, {max_distance}), number -> {extended_mask})")


def _split_into_tile_pairs(df: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Split skewed buckets into tiles and create one bucket per tile pair, so every pair of rows is still compared."""
    df = lookup_join(df, skewed_buckets, ["bucket"]).fillna(2, ["n_tiles"])
    df = df.withColumn("step", F.expr("explode(sequence(1, n_tiles - 1))"))
    tile = F.pmod(F.xxhash64(F.lit("tile"), "node"), "n_tiles")
    other_tile = (tile + F.col("step")) % F.col("n_tiles")
    return df.select(
        F.xxhash64(
            "bucket", F.least(tile, other_tile), F.greatest(tile, other_tile)
        ).alias("bucket"),
        "node",
    )


def _join_buckets(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the merge step of a self-join on rows sorted by bucket. Each batch's last bucket carries over to the next."""

    def build_edges(complete_buckets: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [*find_spanning_edges(*complete_buckets, max_distance)], names=["a", "b"]
        )

    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["bucket"].to_numpy(), batch["node"].to_numpy()]]
        )
        last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield build_edges(buffer[:, :last_bucket_start])
        buffer = buffer[:, last_bucket_start:]
    yield build_edges(buffer)


def _compute_fingerprint(content: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingles(content, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _iter_shingles(content: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles in chunks, so a very large text is never held in memory as one list of words."""
    words, start, is_short = [], 0, True
    while start < len(content):
        end = _WHITE_SPACE.search(content, start + SLICE_BYTES).end()
        words += content[start:end].lower().split()
        if len(words) >= width:
            yield map(b" ".join, zip(*(words[shift:] for shift in range(width))))
            words, is_short = words[len(words) - width + 1 :], False
        start = end
    if words and is_short:
        yield [b" ".join(words)]
