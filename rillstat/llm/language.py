"""Word-based language identification with backoff to character n-grams.

The method follows Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification", VarDial 2016. A word in any language's vocabulary is scored by its log frequency in
each language. An out-of-vocabulary word gets the mean score of its known n-grams at the highest order
that has any. A text's score is the mean over its words, excluding those with no known letter.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    log,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

from rillstat.distributed.scratch import materialize
from rillstat.llm.batches import (
    Parts,
    slice_by_bytes,
    get_bytes_and_offsets,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    broadcast_model,
    sanitized_text,
)
from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 5
SAMPLE_PER_LANGUAGE = 2_000
MAX_MODEL_ENTRIES = 2_000_000
MAX_LANGUAGES = 1_000
MIN_SCORE = 0.4
# A feature's order is n for an n-gram and 0 for a whole word.
_WORD_ORDER = 0
# A feature unseen in a language is assigned the model's minimum frequency divided by this factor.
_UNSEEN_FEATURE_FACTOR = 10
_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_COUNTS_SCHEMA = "lang string, order int, feature string, n long"


def _tokenize_words(texts: pa.Array) -> tuple[Parts, Parts]:
    """Split texts into chunks at spaces and the chunks into lowercase words, and return both."""
    chunks = Parts.at_spaces(texts)
    return chunks, chunks.split(lambda chunk: _WORD_PATTERN.findall(chunk.lower()))


def _extract_ngrams(words: pa.Array, order: int) -> Parts:
    """Extract the character n-grams of each word, padding it with a space on each side except for unigrams."""
    padding = pa.scalar(" " if order > 1 else "", words.type)
    separator = pa.scalar("", words.type)
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(padding, words, padding, separator)
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_bounds = np.searchsorted(char_offsets, offsets)
    counts = np.maximum(np.diff(word_bounds) - order + 1, 0)
    starts = concat_ranges(word_bounds[:-1], counts)
    sizes = char_offsets[starts + order] - char_offsets[starts]
    buffers = pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(
        data[concat_ranges(char_offsets[starts], sizes)]
    )
    return Parts.of(
        pa.LargeStringArray.from_buffers(len(sizes), *buffers), sizes_to_offsets(counts)
    )


def _count_occurrences(parts: Parts, string_counts: np.ndarray) -> np.ndarray:
    """Count the occurrences of each distinct part, weighted by the count of each source string."""
    weights = np.repeat(string_counts, np.diff(parts.bounds))
    return np.bincount(parts.index, weights, len(parts.distinct)).astype(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for rows in slice_by_bytes(texts):
                chunks, words = _tokenize_words(texts[rows])
                word_counts = _count_occurrences(
                    words, np.bincount(chunks.index, minlength=len(chunks.distinct))
                )
                for order in range(MAX_NGRAM_ORDER + 1):
                    features = (
                        words
                        if order == _WORD_ORDER
                        else _extract_ngrams(words.distinct, order)
                    )
                    counts = (
                        word_counts
                        if order == _WORD_ORDER
                        else _count_occurrences(features, word_counts)
                    )
                    keys = {
                        "lang": pa.repeat(lang, len(counts)),
                        "order": np.full(len(counts), order, np.int32),
                    }
                    yield pa.record_batch(
                        {
                            **keys,
                            "feature": features.distinct.cast(pa.string()),
                            "n": counts,
                        }
                    )


class LanguageModel:
    """A language identification model built from ``lang, order, feature, gain`` entries.

    The gain is a feature's log frequency minus that of an unseen feature.
    """

    def __init__(self, languages: Sequence[str], entries: pa.Table):
        self.languages = sorted(languages)
        self._features, self._gains = [], []
        for order in range(MAX_NGRAM_ORDER + 1):
            order_entries = entries.filter(pc.equal(entries["order"], order))
            features = (
                order_entries["feature"]
                .cast(pa.large_string())
                .combine_chunks()
                .dictionary_encode()
            )
            feature_ids, gains = (
                features.indices.to_numpy(),
                order_entries["gain"].to_numpy(),
            )
            language_masks = [
                pc.equal(order_entries["lang"], lang).to_numpy()
                for lang in self.languages
            ]
            self._features.append(features.dictionary)
            self._gains.append(
                [(feature_ids[mask], gains[mask]) for mask in language_masks]
            )

    def _look_up(self, order: int, features: pa.Array) -> np.ndarray:
        """Return the id of each feature, or -1 if no language has it."""
        return pc.index_in(features, self._features[order]).fill_null(-1).to_numpy()

    def _gain(
        self, order: int, language_index: int, feature_ids: np.ndarray
    ) -> np.ndarray:
        gains = np.zeros(len(self._features[order]) + 1)
        np.put(gains, *self._gains[order][language_index])
        return gains[feature_ids]

    def _word_gains(self, words: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return a 0/1 mask of the words with a known feature, and an iterator of word gains per language."""
        word_ids = self._look_up(_WORD_ORDER, words)
        unseen = np.flatnonzero(word_ids < 0)
        backoffs = []
        for order in range(MAX_NGRAM_ORDER, 0, -1):
            ngrams = _extract_ngrams(words.take(unseen), order)
            ngram_ids = self._look_up(order, ngrams.distinct)
            n_known = ngrams.total((ngram_ids >= 0).astype(np.int64))
            backoffs.append((order, unseen, ngrams, ngram_ids, np.maximum(n_known, 1)))
            unseen = unseen[n_known == 0]

        def compute_gains(language_index: int) -> np.ndarray:
            gains = self._gain(_WORD_ORDER, language_index, word_ids)
            for order, rows, ngrams, ngram_ids, n_known in backoffs:
                gains[rows] = (
                    ngrams.total(self._gain(order, language_index, ngram_ids)) / n_known
                )
            return gains

        is_scored = np.ones(len(words), np.int64)
        is_scored[unseen] = 0
        return is_scored, map(compute_gains, range(len(self.languages)))

    def predict(self, texts: pa.Array) -> dict[str, Sequence]:
        """Return ``lang_pred`` and ``score`` for each text."""
        if not self.languages:
            return {
                "lang_pred": pa.repeat(UNDETERMINED, len(texts)),
                "score": np.zeros(len(texts)),
            }
        chunks, words = _tokenize_words(texts)
        n_words = chunks.total(np.diff(words.bounds).astype(np.int64))
        is_scored, gains_by_language = self._word_gains(words.distinct)
        n_scored = chunks.total(words.total(is_scored))
        means = np.array(
            [chunks.total(words.total(gains)) for gains in gains_by_language]
        ) / np.maximum(n_scored, 1)
        score = (
            n_scored
            / np.maximum(n_words, 1)
            / np.exp(means - means.max(axis=0)).sum(axis=0)
        )
        best_indices = np.where(n_words > 0, means.argmax(axis=0), len(self.languages))
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_indices),
            "score": score,
        }


def train_language_model(
    labelled_df: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    max_entries: int = MAX_MODEL_ENTRIES,
) -> LanguageModel:
    """Train a model on the full ``text`` of rows with a non-null ``lang``.

    A language with more than ``sample_per_language`` rows is downsampled to about that many. Sampling
    hashes both ``doc_id`` and text, so rows with a null or duplicate id are not kept or dropped together.
    Features are pruned at a relative frequency threshold that at most ``max_entries`` can meet,
    which bounds the data collected and broadcast.
    """
    df = labelled_df.select("doc_id", col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    row_counts = dict(
        df.groupBy("lang").count().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = [lit(sample_per_language / count) for count in row_counts.values()]
    rate = map_from_arrays(
        array(*map(lit, row_counts)).cast("array<string>"), array(*fractions)
    )[col("lang")]
    sample = df.filter(
        shiftrightunsigned(xxhash64("doc_id", "text"), 11) / 2**53 < rate
    )
    partial_counts = sample.select("lang", sanitized_text().alias("text")).mapInArrow(
        _count_features, _COUNTS_SCHEMA
    )
    counts = materialize(
        partial_counts.groupBy("lang", "order", "feature").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
    min_frequency = max(len(row_counts), 1) * (MAX_NGRAM_ORDER + 1) / max_entries
    frequency = col("n") / col("total")
    entries = counts.join(F.broadcast(totals), ["lang", "order"]).filter(
        frequency >= min_frequency
    )
    gain = log(frequency * _UNSEEN_FEATURE_FACTOR / min_frequency).alias("gain")
    return LanguageModel(
        list(row_counts), entries.select("lang", "order", "feature", gain).toArrow()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text, without a shuffle.

    The score is the language's normalized likelihood for an average word, times the fraction of words
    with a known letter. It is near 1 for monolingual text, lower for mixed text, and 0 for an unknown
    script, however few languages the model has. The result is ``und`` with score 0 if the text is null
    or has no letters, or if the model has no languages. Ties go to the first language in sort order.
    Null and duplicate ids pass through, and empty input returns an empty result.
    """
    broadcast = broadcast_model(docs.sparkSession, model)
    return map_texts(
        docs,
        lambda texts: broadcast.value.predict(texts),
        "lang_pred string, score double",
    )


def _build_language_filter(
    spark: SparkSession,
    model: LanguageModel,
    languages: Sequence[str],
    min_score: float,
) -> Column:
    broadcast = broadcast_model(spark, model)

    @arrow_udf("boolean")
    def matches_language(texts: pa.Array) -> pa.Array:
        predictions = pa.concat_tables(
            pa.table(broadcast.value.predict(texts[rows]))
            for rows in slice_by_bytes(texts)
        )
        mask = pc.and_(
            pc.is_in(predictions["lang_pred"], pa.array(languages)),
            pc.greater_equal(predictions["score"], min_score),
        )
        return mask.combine_chunks()

    return matches_language(sanitized_text())


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] = (),
) -> DataFrame:
    """Keep the rows identified as one of ``languages`` with at least ``min_score``, preserving all columns.

    ``languages`` defaults to all of the model's languages. Texts with no letters are dropped. A model
    with no languages cannot classify the remaining texts, so it keeps them.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(_WORD_PATTERN.pattern))
    return docs.filter(
        _build_language_filter(
            docs.sparkSession, model, list(languages or model.languages), min_score
        )
    )
