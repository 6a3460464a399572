import math
import random
from collections import Counter
from statistics import fmean

import pytest
import regex

from rillstat.llm import queries
from rillstat.llm.language import (
    MAX_MODEL_ENTRIES,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "th er an in on ing",
    "bb": "ción as os ñ que an",
    "cc": "ein ü ß sch er ung",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def lessons():
    rng = random.Random(5)
    return [
        (random_text(rng, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(4)
    ]


@pytest.fixture(scope="module")
def model(spark, lessons):
    rows = [*lessons, (None, "aa"), ("unlabelled words teach nothing", None)]
    train_df = spark.createDataFrame(
        [(doc_id or None, *row) for doc_id, row in enumerate(rows)], LABELLED_SCHEMA
    )
    return train_language_model(with_conflicting_columns(train_df))


def tokenize_words(text):
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())


def features(word, order):
    ngrams = (
        [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]
        if order
        else [word]
    )
    return [ngram for ngram in ngrams if ngram != " "]


def train_reference_predictor(lessons):
    counts = {(lang, order): Counter() for lang in SYLLABLES for order in range(6)}
    for (lang, order), counter in counts.items():
        counter.update(
            f
            for text, label in lessons
            if label == lang
            for word in tokenize_words(text)
            for f in features(word, order)
        )
    unseen_prob = len(counts) / MAX_MODEL_ENTRIES / 10

    def score_word(word, lang):
        for order in (0, 5, 4, 3, 2, 1):
            counter = counts[lang, order]
            if in_vocab := [
                f
                for f in features(word, order)
                if any(counts[other, order][f] for other in SYLLABLES)
            ]:
                return fmean(
                    math.log(counter[f] / counter.total() or unseen_prob)
                    for f in in_vocab
                )

    def predict(text):
        if not tokenize_words(text):
            return "und", 0.0
        scorable_words = [
            word for word in tokenize_words(text) if score_word(word, "aa") is not None
        ]
        likelihoods = {
            lang: math.exp(
                fmean([score_word(word, lang) for word in scorable_words] or [0])
            )
            for lang in SYLLABLES
        }
        return max(likelihoods, key=likelihoods.get), max(likelihoods.values()) / sum(
            likelihoods.values()
        ) * len(scorable_words) / len(tokenize_words(text))

    return predict


def test_predictions_match_reference_backoff_model(spark, model, lessons):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            random_text(rng, n, syllables)
            for syllables in SYLLABLES.values()
            for n in (1, 4, 40)
        ),
    ]
    predictions = identify_languages(
        with_conflicting_columns(make_documents_df(spark, texts)), model
    ).collect()
    for row, (lang, score) in zip(
        predictions, map(train_reference_predictor(lessons), texts), strict=True
    ):
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score))


def test_prediction_uses_full_text_of_long_document(spark, model):
    rng = random.Random(7)
    text = (
        random_text(rng, 10_000, SYLLABLES["aa"])
        + " "
        + random_text(rng, 30_000, SYLLABLES["cc"])
    )
    assert (
        identify_languages(make_documents_df(spark, [text]), model).first().lang_pred
        == "cc"
    )


def test_filter_returns_known_language_rows_unchanged(spark, model, lessons):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [lessons[0][0], lessons[0][0], lessons[-1][0], None, "123", "漢字"],
            [1, 1, 2, 3, 4, 5],
        )
    )
    assert (
        filter_by_language(docs, model).collect()
        == docs.filter("doc_id <= 2").collect()
    )
    assert [
        row.doc_id
        for row in filter_by_language(docs, model, languages=["cc"]).collect()
    ] == [2]


@pytest.mark.parametrize("languages", [["aa"], ["aa", "bb"]])
def test_rejects_unknown_script_with_few_training_languages(spark, lessons, languages):
    rows = [
        (doc_id, *example)
        for doc_id, example in enumerate(lessons)
        if example[1] in languages
    ]
    subset_model = train_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    docs = make_documents_df(
        spark,
        [
            lessons[0][0],
            f"{lessons[0][0]} язык",
            "это совсем другой язык",
            "один язык и the",
        ],
    )
    assert [row.doc_id for row in filter_by_language(docs, subset_model).collect()] == [
        0,
        1,
    ]
    assert identify_languages(docs, subset_model).filter("doc_id = 2").first()[1:] == (
        "aa",
        0.0,
    )


def test_breaks_language_ties_alphabetically(spark):
    docs = spark.createDataFrame(
        [(1, "same words", "zz"), (2, "same words", "yy")], LABELLED_SCHEMA
    )
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs, train_language_model(docs)).collect()
    } == {("yy", 0.5)}


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    docs = make_documents_df(spark, ["words", "123", None])
    assert {
        (row.lang_pred, row.score) for row in identify_languages(docs, model).collect()
    } == {("und", 0.0)}
    assert [row.text for row in filter_by_language(docs, model).collect()] == ["words"]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    predictions = queries.predicted_languages(spark, data_dir).join(
        queries.read_documents(spark, data_dir), "doc_id"
    )
    rows = predictions.filter("held_out").select("lang", "lang_pred").collect()
    assert len(rows) > 200 and fmean(row.lang == row.lang_pred for row in rows) >= 0.97


def test_learns_language_when_all_rows_share_one_id(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame(
        [(7, random_text(rng, 20), "aa") for _ in range(1000)], LABELLED_SCHEMA
    )
    assert (
        filter_by_language(
            docs, train_language_model(docs, sample_per_language=20)
        ).count()
        == 1000
    )
