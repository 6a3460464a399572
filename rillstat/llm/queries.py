"""Predefined reports over a directory containing the Parquet tables ``documents`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    crc32,
    floor,
    format_string,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from rillstat.distributed.scratch import materialize
from rillstat.llm.bpe import BytePairTokenizer, encode_and_decode, get_tokenizer_path
from rillstat.llm.exact_search import to_sparse, top_inner_products
from rillstat.llm.language import identify_languages, train_language_model
from rillstat.llm.neighbours import build_index, nearest_neighbours
from rillstat.llm.packing import pack_documents
from rillstat.llm.pseudonyms import PII_KIND_NAMES, pseudonymize_text
from rillstat.llm.secret_scan import PATTERN_KINDS, RANDOM_KIND, scan_secrets
from rillstat.llm.simhash import near_duplicate_groups
from rillstat.llm.tiles import all_finite
from rillstat.llm.unigram import UnigramCounter, count_tokens

BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
# Spark redacts a config value from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.rillstat.pseudonyms.secret"
# For demo use only: this key is public, so anyone can reverse the pseudonyms it produces.
DEMO_KEY = "rillstat trial key"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id, embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def load_bpe_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the BPE tokenizer used by the encoding and packing reports."""
    return BytePairTokenizer(get_tokenizer_path(BPE_TOKENIZER_FILE, tokenizer_dir))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the session config, falling back to the public demo key."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every 100th vector, quantized to steps of 1/1024."""
    quantized = transform("embedding", lambda value: floor(value.cast("double") * 1024))
    valid_embeddings = embeddings(spark, data_dir).filter(all_finite(col("embedding")))
    vectors = valid_embeddings.select("vec_id", to_sparse(quantized).alias("vector"))
    return top_inner_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


EXACT_TOP_PRODUCTS_SQL = """
WITH steps AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM steps q JOIN steps c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all vectors and return the 5 approximate nearest neighbours of every 50th vector, excluding itself."""
    vectors = embeddings(spark, data_dir)
    return nearest_neighbours(
        materialize(build_index(vectors)), vectors.filter("vec_id % 50 = 0"), k=5
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, using the SentencePiece model's 32,000 scored pieces as a unigram vocabulary."""
    counter = UnigramCounter.from_sentencepiece(
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return count_tokens(read_documents(spark, data_dir), counter)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of them are ``held_out`` from training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _count(items: Column, kind: str) -> Column:
    return (
        size(F.filter(items, lambda item: item == kind)).cast("long").alias(f"n_{kind}")
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the number of replacements per PII kind."""
    result = pseudonymize_text(col("text"), get_pseudonym_key(spark)).alias("result")
    rewritten = read_documents(spark, data_dir).select("doc_id", result)
    return rewritten.select(
        "doc_id",
        "result.text",
        *(_count(col("result.kinds"), kind) for kind in PII_KIND_NAMES),
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text, for comparing runs."""
    return encode_and_decode(
        read_documents(spark, data_dir), load_bpe_tokenizer(tokenizer_dir)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return each piece's sequence id and offset."""
    return pack_documents(
        read_documents(spark, data_dir), load_bpe_tokenizer(tokenizer_dir)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets.

    Returns the match count per pattern, a digest of those matches' spans, and all ``spans`` as ``kind:start:end``.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda s: format_string("%s:%d:%d", s["kind"], s["start"], s["end"]),
            ),
            ",",
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(_count(col("secrets.kind"), kind) for kind in PATTERN_KINDS),
        sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
