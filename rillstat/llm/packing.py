"""Pack tokenized documents into fixed-length training sequences.

Only documents longer than a sequence are split, as in Ding et al., "Fewer Truncations Improve
Language Modeling", ICML 2024. Texts are tokenized once, and only the piece lengths are shuffled
into shards of bounded size. Each shard is a random sample of the corpus, so it packs as efficiently
as the full corpus would, except for its last sequence (about one sequence in ten thousand).
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from rillstat.distributed.groups import split_by_group_size
from rillstat.distributed.scratch import materialize
from rillstat.llm.batches import (
    MAX_TASKS,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    broadcast_model,
)
from rillstat.llm.bin_completion import pack_bins
from rillstat.llm.bpe import BytePairTokenizer
from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 16_384
STEPS_PER_PIECE = 50


def _chunk_token_ids(
    ids: pa.ListArray, capacity: int, separator: int, with_ids: bool
) -> pa.ListArray:
    """Append the separator to each list of token ids and split it into pieces of at most ``capacity`` tokens."""
    sizes = ids.value_lengths().to_numpy().astype(np.int64)
    tokens = np.insert(ids.flatten().to_numpy(), np.cumsum(sizes), separator).astype(
        "<i4", copy=False
    )
    piece_counts = sizes // capacity + 1
    doc_indices = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    stop = sizes[doc_indices] % capacity + 1 + piece_indices * capacity
    start = np.maximum(stop - capacity, 0)
    offsets = sizes_to_offsets(stop - start)
    columns = {
        "piece": piece_indices.astype(np.int32),
        "start": start,
        "length": stop - start,
        "ids_crc32": pa.array(
            [zlib.crc32(tokens[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64()
        ),
    }
    if with_ids:
        columns["ids"] = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(piece_counts).astype(np.int32),
        pa.record_batch(columns).to_struct_array(),
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    capacity: int = MAX_SEQUENCE_LENGTH,
    separator: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``separator`` and split the token ids into pieces.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (offset in the document),
    ``length``, ``ids_crc32`` and, if ``with_ids`` is set, ``ids``. Only a document's first piece can
    be shorter than ``capacity``.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)
    fields = "piece: int, start: long, length: long, ids_crc32: long" + (
        ", ids: array<int>" if with_ids else ""
    )

    def chunk_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "pieces": _chunk_token_ids(
                tokenizer_bc.value.encode(texts), capacity, separator, with_ids
            )
        }

    return map_texts(docs, chunk_batch, f"pieces array<struct<{fields}>>").select(
        "doc_id", inline("pieces")
    )


def assign_sequences(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    shard_pieces: int = PIECES_PER_SHARD,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each row from ``chunk_documents`` a ``sequence_id`` and an ``offset``, with no gaps between pieces.

    ``steps_per_piece`` only limits the search for a packing better than best fit; every piece is always packed.
    """
    sort_cols = ["length", "doc_id", "piece", "ids_crc32"]
    materialized = materialize(pieces.withColumn("row", monotonically_increasing_id()))
    num_shards = materialized.count() // shard_pieces + 1
    # Shard by key hash so the sequences don't depend on input partitioning. Only skewed keys are sharded by row id.
    regular, skewed = split_by_group_size(
        materialized, ["doc_id", "piece"], shard_pieces // 4
    )
    hashed = regular.withColumn("row", xxhash64("doc_id", "piece"))
    hashed = (
        hashed
        if skewed is None
        else hashed.unionByName(skewed.withColumn("row", xxhash64("row")))
    )

    def pack_shard(key: tuple, table: pa.Table) -> pa.Table:
        table = table.drop_columns("shard").sort_by(
            [(name, "ascending") for name in sort_cols]
        )
        bins = pack_bins(
            table["length"].to_pylist(), capacity, steps_per_piece * shard_pieces
        )
        lengths = np.array([length for bin_items in bins for length in bin_items])
        piece_counts = np.array([len(bin_items) for bin_items in bins])
        starts = sizes_to_offsets(lengths)[:-1]
        offsets = starts - np.repeat(
            starts[sizes_to_offsets(piece_counts)[:-1]], piece_counts
        )
        sequence_ids = np.repeat(
            np.arange(len(bins)) * num_shards + key[0].as_py(), piece_counts
        )
        order = np.argsort(lengths, kind="stable")
        return table.append_column("sequence_id", [sequence_ids[order]]).append_column(
            "offset", [offsets[order]]
        )

    schema = (
        ", ".join(f"{name} {dtype}" for name, dtype in pieces.dtypes)
        + ", sequence_id long, offset long"
    )
    sharded = hashed.select(
        *pieces.columns, pmod("row", lit(num_shards)).alias("shard")
    )
    return (
        sharded.repartition(min(2 * num_shards, MAX_TASKS), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    capacity: int = MAX_SEQUENCE_LENGTH,
    separator: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Pack all tokens of all documents into as few sequences as the search can find.

    Runs ``chunk_documents`` followed by ``assign_sequences``. A null or empty text yields only the
    separator, and a long text is split into as many pieces as needed. Pieces of equal length are
    assigned in id order. Duplicate rows are each packed, null ids are preserved, and empty input
    produces an empty result.
    """
    return assign_sequences(
        chunk_documents(docs, tokenizer, capacity, separator, with_ids), capacity
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces packed with ``with_ids=True`` into one row per sequence.

    Returns ``sequence_id``, the token ``ids`` and the start ``offsets`` of the pieces.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        flatten("pieces.ids").alias("ids"),
        col("pieces.offset").alias("offsets"),
    )
