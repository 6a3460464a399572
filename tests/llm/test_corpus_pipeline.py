import random

import corpus_pipeline
from rillstat.distributed.scratch import materialize
from tests.llm.corpus import random_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Not a real card number.
TEST_CARD_NUMBER = "4111111111111111"


def test_each_stage_processes_previous_stage_output(spark, library_tokenizer):
    rng = random.Random(10)
    aa_text = random_text(rng, 50)
    bb_text = random_text(rng, 50, "ción as os ñ que")
    long_text = random_text(rng, 6000)
    texts = [
        aa_text,
        aa_text.upper(),
        f"{bb_text} {TEST_CARD_NUMBER}",
        long_text,
        f"{long_text} er",
        None,
        "",
        "12 34",
        random_text(rng, 30),
    ]
    labels = ["aa", "aa", "bb", "aa", "aa", "aa", None, None, None]
    rows = [
        (n, text, lang, None, text and len(text) or None)
        for n, (text, lang) in enumerate(zip(texts, labels))
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[0]], DOCUMENTS_SCHEMA)
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        stage_outputs.append(sorted(docs.collect(), key=lambda row: row.doc_id))
    language_filtered, deduplicated, redacted, packed = stage_outputs

    assert [row.doc_id for row in language_filtered] == [0, 0, 1, 2, 3, 4, 8]
    assert [row.doc_id for row in deduplicated] == [0, 2, 3, 8]
    assert [
        after.doc_id for before, after in zip(deduplicated, redacted) if before != after
    ] == [2]
    assert TEST_CARD_NUMBER not in redacted[1].text and redacted[1].text.startswith(
        bb_text
    )
    for row in redacted:
        assert (
            sum(piece.length for piece in packed if piece.doc_id == row.doc_id)
            == len(library_tokenizer.encode(row.text)) + 1
        )


def test_pipeline_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert result.collect() == []
