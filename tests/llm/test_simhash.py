import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rillstat.llm.queries import simhash_groups
from rillstat.llm.simhash import (
    HalfRadiusHammingBall,
    drop_near_duplicates,
    near_duplicate_groups,
    compute_simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference(size):
    for text in EDGE_CASE_TEXTS:
        assert compute_simhash(
            (text or "").encode(), size
        ) % 2**64 == reference_fingerprint(text, size)


def test_fingerprint_does_not_truncate_long_text():
    text = "a b c " * 25_000 + "d " * 80_000
    assert compute_simhash(text.encode()) % 2**64 == xxh64_intdigest(b"d d d", 42)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 5])
def test_half_radius_hamming_ball_components_match_brute_force(radius):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(40 if radius == 5 else 400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2)))
        )
    values = sorted(set(values))
    ball = HalfRadiusHammingBall(radius)
    edges = (
        ball.links(*ball.variants(np.array(values, np.uint64))).view(np.uint64).tolist()
    )
    reference_edges = [
        (a, b) for a in values for b in values if (a ^ b).bit_count() <= radius
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, reference_edges)


def test_groups_match_brute_force(spark, tmp_path, like_a_cluster):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 30) for _ in range(20)),
        *["the same text again"] * 30,
    ]
    mutated_words = random_text(rng, 300).split()
    for _ in range(25):
        mutated_words[rng.randrange(300)] = "changed"
        texts.append(" ".join(mutated_words))
    rng.shuffle(texts)
    with_conflicting_columns(make_documents_df(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    fingerprints = [reference_fingerprint(text) for text in texts]
    ids = range(len(texts))
    group_ids = reference_connected_components(
        ids,
        [
            (a, b)
            for a in ids
            for b in ids
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ],
    )
    assert any(
        (fingerprints[i] ^ fingerprints[group_ids[i]]).bit_count() > 3 for i in ids
    )
    actual = sorted(map(tuple, simhash_groups(spark, str(tmp_path)).collect()))
    assert actual == [(i, f"{fingerprints[i]:016x}", group_ids[i]) for i in ids]


def test_deduplication_keeps_one_full_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A B C"),
        (2, "x y z"),
        (None, "x y z"),
        (None, "only here"),
        (7, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [(row.doc_id, row.text, row.root) for row in deduplicated_df.collect()]
    expected = [
        (1, "a b c", "extra"),
        (2, "x y z", "extra"),
        (None, "only here", "extra"),
        (7, None, "extra"),
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
