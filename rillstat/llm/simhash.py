"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Fingerprints follow Charikar, "Similarity Estimation Techniques from Rounding Algorithms", STOC
2002. Two fingerprints are within a Hamming radius if and only if their half-radius balls intersect.
Each distinct fingerprint therefore emits its variants within half the radius, the variants are
shuffled, and fingerprints that share a variant are verified and linked.

Exact duplicates share a fingerprint and emit once, and each variant comes from at most one
fingerprint per flip mask, so even very large duplicate groups do not create a hot key.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, every, min_by, struct
from xxhash import xxh64_intdigest

from rillstat.distributed.components import connected_components
from rillstat.distributed.joins import lookup_join
from rillstat.distributed.scratch import (
    broadcast_if_small,
    materialize,
    materialize_for_join,
)
from rillstat.llm.batches import MAX_TASKS, sanitized_text
from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 3
FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1
_VARIANTS_PER_BATCH = 2**21
_VARIANTS_PER_BUCKET = 2**18
_BUCKETS_PER_TASK = 16
# An odd multiplier that spreads values which differ in few bits (Fibonacci hashing).
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_SIZE) -> int:
    """Return a signed integer with the bits that are set in over half of the text's XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    n_shingles = max(len(words) - shingle_words + 1, 1)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for _ in range(0, n_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_SIZE) -> Column:
    """Return the SimHash fingerprint of a non-null text column."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


class HalfRadiusHammingBall:
    """Bit-flip masks that generate a fingerprint's variants within half of ``radius``, ordered by popcount.

    An odd radius 2h + 1 splits unevenly: one side flips h bits and the other h + 1. Fingerprints at
    that distance differ in parity, so only the even-parity one flips h + 1. At least h + 1 differing
    bits lie in the same 32-bit half, so only masks within one half are needed. At radius 3 this
    gives 561 variants on average instead of 2,081, without missing any pair.
    """

    def __init__(self, radius: int):
        if not 0 <= radius <= 6:
            raise ValueError("ball hashing takes distances from 0 to 6 bits")
        self.radius = radius
        flips = [
            bits
            for size in range(radius // 2 + 1)
            for bits in combinations(range(FINGERPRINT_BITS), size)
        ]
        self.short = len(flips)
        if radius % 2:
            for half in (
                range(FINGERPRINT_BITS // 2),
                range(FINGERPRINT_BITS // 2, FINGERPRINT_BITS),
            ):
                flips += combinations(half, radius // 2 + 1)
        self.masks = np.array(
            [sum(1 << bit for bit in bits) for bits in flips], np.uint64
        )

    def variants(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all variants of the fingerprints and the index of the mask that produced each."""
        mask_ids = np.arange(len(self.masks), dtype=np.uint16)
        even_parity = fingerprints[np.bitwise_count(fingerprints) % 2 == 0]
        expansions = [
            (fingerprints, mask_ids[: self.short]),
            (even_parity, mask_ids[self.short :]),
        ]
        return (
            np.concatenate(
                [
                    (sources[:, None] ^ self.masks[ids]).ravel()
                    for sources, ids in expansions
                ]
            ),
            np.concatenate([np.tile(ids, len(sources)) for sources, ids in expansions]),
        )

    def links(self, variants: np.ndarray, mask_ids: np.ndarray) -> np.ndarray:
        """Return verified edges that connect all fingerprints within the radius that share a variant.

        A star replaces all pairs: the fingerprint nearest the variant is within the radius of the others,
        unless all flipped h + 1 bits, in which case matching pairs also collide with fewer flips.
        """
        order = np.argsort(variants)
        equals_next = np.diff(variants[order]) == 0
        collisions = order[
            np.append(equals_next, False) | np.insert(equals_next, 0, False)
        ]
        collisions = collisions[
            np.lexsort((mask_ids[collisions], variants[collisions]))
        ]
        sources = variants[collisions] ^ self.masks[mask_ids[collisions]]
        _, group_starts, group_ids = np.unique(
            variants[collisions], return_index=True, return_inverse=True
        )
        nearest = sources[group_starts][group_ids]
        verified = (sources != nearest) & (
            np.bitwise_count(sources ^ nearest) <= self.radius
        )
        pairs = np.column_stack([sources, nearest])[verified].view(np.int64)
        return np.unique(np.sort(pairs, axis=1), axis=0)


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _emit_variants(
    ball: HalfRadiusHammingBall, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack variants into one row per hash bucket, so each variant costs ten bytes to shuffle."""
    chunk_size = max(1, _VARIANTS_PER_BATCH // len(ball.masks))
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for start in range(0, len(fingerprints), chunk_size):
            variants, mask_ids = ball.variants(fingerprints[start : start + chunk_size])
            bucket_ids = (
                (variants * _HASH_MULTIPLIER >> 32) * np.uint64(buckets) >> 32
            ).astype(np.min_scalar_type(buckets))
            order = np.argsort(bucket_ids, kind="stable")
            unique_buckets, bucket_starts = np.unique(
                bucket_ids[order], return_index=True
            )
            bounds = np.append(bucket_starts, len(order))
            packed = {
                "variants": _to_binary_array(variants[order], bounds),
                "patterns": _to_binary_array(mask_ids[order], bounds),
            }
            yield pa.record_batch({"bucket": unique_buckets.astype(np.int32), **packed})


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return edges ``a, b`` connecting fingerprints within ``max_distance``. Input must be materialized and unique."""
    ball = HalfRadiusHammingBall(max_distance)
    n_variants = distinct_df.count() * (len(ball.masks) + ball.short) // 2
    n_buckets = min(n_variants // _VARIANTS_PER_BUCKET + 1, 2**31 - 1)
    # Fingerprints are much smaller than their variants, so partitioning by input size would give too few tasks.
    n_tasks = min(n_buckets // _BUCKETS_PER_TASK + 1, MAX_TASKS)

    def find_edges(bucket: pa.Table) -> pa.Table:
        variants, mask_ids = (
            b"".join(bucket[name].to_pylist()) for name in ("variants", "patterns")
        )
        pairs = ball.links(
            np.frombuffer(variants, np.uint64), np.frombuffer(mask_ids, np.uint16)
        )
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    repartitioned = distinct_df.select("fingerprint").repartition(n_tasks)
    packed_variants = repartitioned.mapInArrow(
        partial(_emit_variants, ball, n_buckets),
        "bucket int, variants binary, patterns binary",
    )
    return (
        packed_variants.repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_edges, "a long, b long")
    )


def _build_duplicate_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``fingerprint, root, component_id`` for each fingerprint in a group with more than one row."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    roots = connected_components(
        link_fingerprints(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = roots.unionByName(
        roots.select(col("root").alias("fingerprint"), "root").distinct()
    )
    members = lookup_join(distinct_df, components, ["fingerprint"]).filter(
        "n > 1 OR root IS NOT NULL"
    )
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    component_ids = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return materialize_for_join(
        lookup_join(members, component_ids, ["root"]).select(
            "fingerprint", "root", "component_id"
        )
    )


def _assign_component_ids(fingerprints: DataFrame, groups: DataFrame) -> DataFrame:
    singleton_defaults = {
        "root": coalesce("root", "fingerprint"),
        "component_id": coalesce("component_id", "doc_id"),
    }
    return lookup_join(fingerprints, groups, ["fingerprint"]).withColumns(
        singleton_defaults
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Text is split on ASCII whitespace and A-Z is lowercased; text shorter than a shingle forms a
    single shingle. Null and blank texts have fingerprint zero and are linked like any other. Text is
    never truncated. Duplicate rows are preserved, and sharing an ID does not link rows. A component's
    ID is null only if all its document IDs are null. Empty input returns an empty result.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", fingerprint(sanitized_text(), shingle_words).alias("fingerprint")
        )
    )
    return _assign_component_ids(
        fingerprints, _build_duplicate_groups(fingerprints, max_distance)
    ).drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest ID in each of the ``near_duplicate_groups``.

    If several rows share that ID, the one whose text sorts first is kept.
    """
    fingerprint_col = fingerprint(sanitized_text(), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", fingerprint_col))
    groups = _build_duplicate_groups(fingerprints, max_distance)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    id_stats = (
        _assign_component_ids(fingerprints, groups)
        .groupBy("doc_id")
        .agg(count("*").alias("n"), every(is_canonical).alias("leads"))
    )
    excluded_ids = materialize(id_stats.filter("n > 1 OR NOT leads"))

    def filter_docs_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)

    canonical_docs = filter_docs_by_ids(excluded_ids, "left_anti")
    duplicate_ids = excluded_ids.filter("n > 1")
    if duplicate_ids.isEmpty():
        return canonical_docs
    # These rows have non-unique IDs, so match them to their groups by text fingerprint.
    ambiguous_docs = filter_docs_by_ids(duplicate_ids, "left_semi").select(
        "doc_id", fingerprint_col, struct("*").alias("row")
    )
    first_row = min_by("row", struct("row.text", col("row").cast("string"))).alias(
        "row"
    )
    return canonical_docs.union(
        _assign_component_ids(ambiguous_docs, groups)
        .filter(is_canonical)
        .groupBy("root")
        .agg(first_row)
        .select("row.*")
    )
