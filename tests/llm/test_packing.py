import random
import struct
import zlib
from functools import cache
from itertools import accumulate, combinations, groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from rillstat.llm.bin_completion import (
    best_fit_decreasing,
    pack_bins,
    bin_count_lower_bound,
)
from rillstat.llm.packing import assemble_sequences, pack_documents, assign_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)


def optimal_bin_count(lengths, capacity):
    @cache
    def min_bins(remaining):
        if not remaining:
            return 0
        first, *rest = remaining
        feasible_subsets = (
            c
            for n in range(len(remaining))
            for c in combinations(rest, n)
            if sum(lengths[i] for i in (first, *c)) <= capacity
        )
        return 1 + min(
            min_bins(tuple(i for i in rest if i not in subset))
            for subset in feasible_subsets
        )

    return min_bins(tuple(range(len(lengths))))


def assert_valid_packing(bins, lengths, capacity):
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert all(0 < sum(bin_items) <= capacity for bin_items in bins)


def test_bin_completion_uses_fewer_bins_than_best_fit():
    lengths = [3, 3, 2, 2, 2, 2]
    assert (len(best_fit_decreasing(lengths, 7)), len(pack_bins(lengths, 7, 1000))) == (
        3,
        2,
    )
    lengths = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert (
        len(best_fit_decreasing(lengths, 100)),
        len(pack_bins(lengths, 100, 10**5)),
    ) == (110, 90)


@given(
    st.lists(st.integers(1, 30), max_size=9)
    | st.lists(st.integers(6, 15), min_size=6, max_size=10),
    st.integers(0, 60),
)
@settings(deadline=None, max_examples=300)
def test_full_search_is_optimal_and_step_limited_search_is_valid(lengths, max_steps):
    optimal_bins = pack_bins(lengths, 30, 10**9)
    step_limited_bins = pack_bins(lengths, 30, max_steps)
    assert_valid_packing(optimal_bins, lengths, 30)
    assert_valid_packing(step_limited_bins, lengths, 30)
    assert (
        bin_count_lower_bound(lengths, 30)
        <= len(optimal_bins)
        == optimal_bin_count(lengths, 30)
    )
    assert (
        len(optimal_bins)
        <= len(step_limited_bins)
        <= len(best_fit_decreasing(lengths, 30))
    )


def test_packs_each_token_exactly_once_for_edge_cases(
    spark, tokenizer, library_tokenizer
):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        random_text(rng, 3000),
        *(random_text(rng, n % 25) for n in range(80)),
    ]
    packed_df = pack_documents(
        with_conflicting_columns(make_documents_df(spark, texts)),
        tokenizer,
        capacity=64,
        with_ids=True,
    )
    rows = sorted(packed_df.collect(), key=lambda row: (row.sequence_id, row.offset))

    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, stop in enumerate(reversed(range(len(ids), 0, -64))):
            chunk = ids[max(stop - 64, 0) : stop]
            expected.append(
                (
                    doc_id,
                    piece,
                    stop - len(chunk),
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                    chunk,
                )
            )
    assert sorted(tuple(row)[:6] for row in rows) == expected

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) <= bin_count_lower_bound([row.length for row in rows], 64) + 1
    for sequence_id, pieces in groupby(rows, lambda row: row.sequence_id):
        pieces = list(pieces)
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets == sequences[
            sequence_id
        ].offsets and total <= 64
        assert sequences[sequence_id].ids == [
            token for piece in pieces for token in piece.ids
        ]


def test_rows_with_duplicate_ids_are_packed_and_distributed_across_shards(
    spark, like_a_cluster
):
    pieces = spark.range(400).selectExpr(
        "CAST(NULL AS LONG) doc_id", "0 piece", "0L start", "5L length", "1L ids_crc32"
    )
    rows = (
        assign_sequences(pieces, capacity=10, shard_pieces=50)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len({(row.sequence_id, row.offset) for row in rows}) == 400
    assert len({row.task for row in rows}) > 4


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert pack_documents(make_documents_df(spark, []), tokenizer).collect() == []
