import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rillstat.llm.batches import Parts, slice_by_bytes, map_texts

TEXTS = st.lists(st.text(" ab\né 　", max_size=12), max_size=8)


@given(TEXTS, st.integers(1, 30))
@settings(deadline=None)
def test_slices_cover_all_rows_with_bounded_size(texts, max_bytes):
    chunks = [
        texts[row_slice]
        for row_slice in slice_by_bytes(pa.array(texts, pa.string()), max_bytes)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        chunk and len("".join(chunk[1:]).encode()) <= max_bytes for chunk in chunks
    )


@given(TEXTS)
@settings(deadline=None)
def test_parts_reconstruct_original_texts(texts):
    parts = Parts.at_spaces(pa.array(["skipped", *texts], pa.string())[1:])
    distinct_parts = parts.strings()
    reconstructed = [
        "".join(distinct_parts[i] for i in parts.index[a:b])
        for a, b in zip(parts.bounds, parts.bounds[1:])
    ]
    assert reconstructed == texts
    assert parts.total(
        np.array([len(part) for part in distinct_parts], np.int64)
    ).tolist() == [len(text) for text in texts]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 'a' AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert tuple(
        map_texts(docs, lambda texts: {"seen": texts}, "seen string").first()
    ) == ("a", "a�b")
