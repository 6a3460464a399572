import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillstat.llm.bpe import BytePairTokenizer, decode, encode, get_tokenizer_path
from rillstat.llm.queries import byte_pair_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" ' a s e t 1 ! < é 漢 😀".split(),
    "ll",
    "<|endoftext|>",
    "<|",
    " ",
    " ",
    "\n",
    " ",
    " ",
    "\x1c",
]


def assert_matches_reference_tokenizer(texts, tokenizer, library_tokenizer):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=6,
    )
)
@settings(deadline=None, max_examples=200)
def test_encoding_matches_reference_for_arbitrary_text(
    texts, tokenizer, library_tokenizer
):
    assert_matches_reference_tokenizer(texts, tokenizer, library_tokenizer)


def test_batch_encoding_matches_reference(data_dir, tokenizer, library_tokenizer):
    texts = pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()
    assert_matches_reference_tokenizer(texts[:150], tokenizer, library_tokenizer)


def test_ties_merge_leftmost_pair_in_short_and_long_words(tokenizer, library_tokenizer):
    runs = [" ".join(char * length for char in "abeo.-=!") for length in range(1, 70)]
    long_word = "".join(random.Random(0).choices("etaoin", k=20_000))
    assert_matches_reference_tokenizer(
        [*runs, "a" * 20_001, long_word], tokenizer, library_tokenizer
    )


def test_letter_classification_matches_reference_for_recent_unicode(
    tokenizer, library_tokenizer
):
    texts = [
        f"a{chr(code)}'s 1{chr(code)}'t"
        for code in (0x10D4A, 0x1C89, 0x10940, 0x323B0, 0x11DE0, 0x3D000)
    ]
    assert_matches_reference_tokenizer(texts, tokenizer, library_tokenizer)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(get_tokenizer_path("word_bpe_49k.json"))


def test_digests_match_reference_for_edge_cases(spark, tmp_path, library_tokenizer):
    texts = [*EDGE_CASE_TEXTS, "end<|endoftext|> start"]
    with_conflicting_columns(make_documents_df(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, text in enumerate(texts):
        ids = library_tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(part.encode()).hexdigest() for part in hash_inputs),
            )
        )
    assert (
        sorted(map(tuple, byte_pair_digests(spark, str(tmp_path)).collect()))
        == expected
    )


def test_round_trip_preserves_duplicate_rows_and_null_ids(spark, tokenizer):
    docs = make_documents_df(spark, ["same", "same", "no id", None], [1, 1, None, 2])
    actual = decode(encode(docs, tokenizer), tokenizer).collect()
    assert list(map(tuple, actual)) == [
        (1, "same"),
        (1, "same"),
        (None, "no id"),
        (2, ""),
    ]
    assert encode(make_documents_df(spark, []), tokenizer).collect() == []


def test_decode_skips_unknown_ids_and_replaces_truncated_utf8(
    tokenizer, library_tokenizer
):
    truncated_ids = library_tokenizer.encode("😀").ids[:1]
    ids = pa.array(
        [None, [], [64, None, -1, 10**6, 65], truncated_ids], pa.list_(pa.int32())
    )
    assert tokenizer.decode(ids).to_pylist() == [
        "",
        "",
        "ab",
        library_tokenizer.decode(truncated_ids),
    ]
