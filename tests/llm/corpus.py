"""Small document tables and helpers for tests. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "it's  they'll   we'd\n\n x   y  z　 \u0085 end ",
    "ÉCOLE école Straße İstanbul ǅ é",
    "漢字かな交じり文 한국어 😀😀 👩‍👩‍👧 \x00 \x1c �",
    "12345 67.89 -- !!! ???",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
]
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "fingerprint root component_id n first leads row score lang_pred ids pieces piece length shard block offset "
    "n_tokens secrets result rank query_id node order feature"
).split()


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    return spark.createDataFrame(
        list(zip(ids or range(len(texts)), texts)), "doc_id long, text string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def random_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "th er an in on re ing tion ed es",
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_udf_or_shuffle(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow", "Exchange"))
