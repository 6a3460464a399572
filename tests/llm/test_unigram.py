from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers.models import Unigram

from rillstat.llm.bpe import get_tokenizer_path
from rillstat.llm.queries import SENTENCEPIECE_MODEL_FILE, unigram_token_counts
from rillstat.llm.unigram import UnigramCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


def build_reference_model(scores, byte_fallback):
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [*((piece, 0.0) for piece in reserved), *scores.items()], 0, byte_fallback
    )


def test_breaks_score_ties_by_longest_last_piece():
    scores = {"▁": -1.0, "a": -1.0, "bcd": -1.0, "▁abc": -2.0, "d": -1.0}
    assert UnigramCounter(scores, False).count(pa.array(["abcd"])).tolist() == [3]


@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=14,
    ),
    st.lists(st.text("aab é漢", max_size=14), max_size=5),
    st.booleans(),
)
@settings(deadline=None, max_examples=300)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    model = build_reference_model(scores, byte_fallback)
    expected = [
        len(model.tokenize(text and f" {text}".replace(" ", "▁"))) for text in texts
    ]
    assert (
        UnigramCounter(scores, byte_fallback)
        .count(pa.array(texts, pa.string()))
        .tolist()
        == expected
    )


def test_counts_match_sentencepiece_for_unigram_model_file(tmp_path, data_dir):
    model = ModelProto.FromString(
        Path(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    )
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -piece_id.bit_length()
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "<s> <unk> <0x41>",
        *pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()[:60],
    ]
    expected = [
        len(ids)
        for ids in SentencePieceProcessor(
            model_file=f"{tmp_path}/unigram.model"
        ).encode(texts)
    ]
    assert (
        UnigramCounter.from_sentencepiece(f"{tmp_path}/unigram.model")
        .count(pa.array(texts))
        .tolist()
        == expected
    )


def test_counts_match_reference_for_edge_cases_and_long_text(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "the thing " * 20_000 + "x" * 30_000, "one", "one"]
    ids = [*range(len(texts) - 2), None, None]
    with_conflicting_columns(make_documents_df(spark, texts, ids)).coalesce(
        1
    ).write.parquet(f"{tmp_path}/documents.parquet")
    processor = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    model = build_reference_model(
        {processor.id_to_piece(i): processor.get_score(i) for i in range(259, 32_000)},
        True,
    )
    expected = [
        (doc_id, len(model.tokenize(processor.normalize(text or ""))))
        for doc_id, text in zip(ids, texts)
    ]
    assert (
        list(map(tuple, unigram_token_counts(spark, str(tmp_path)).collect()))
        == expected
    )


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), UnigramCounter({"a": -1.0}, False)
        ).collect()
        == []
    )
