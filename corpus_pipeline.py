"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Stage outputs are materialized in the shared checkpoint directory, so losing an executor only
reruns that executor's tasks for the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rillstat.distributed.scratch import materialize
from rillstat.llm.language import filter_by_language, train_language_model
from rillstat.llm.packing import pack_documents
from rillstat.llm.pseudonyms import pseudonymize
from rillstat.llm.queries import load_bpe_tokenizer, read_documents, get_pseudonym_key
from rillstat.llm.simhash import drop_near_duplicates


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop null texts and those in no known language."""
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize non-null texts and recompute ``n_chars``, since replacing a date can change the length."""
    return pseudonymize(docs, get_pseudonym_key(spark)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into training sequences, treating null text as empty."""
    return pack_documents(docs, load_bpe_tokenizer())


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
