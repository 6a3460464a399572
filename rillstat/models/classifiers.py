"""Logistic regression classifiers trained on per-site or per-site-year features."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    log1p,
    lower,
    pmod,
    signum,
    split,
    stddev_pop,
    when,
    xxhash64,
)

from rillstat.distributed.joins import union_by_name
from rillstat.distributed.scratch import materialize
from rillstat.functions.chemistry import CHEMICALS, NITRATE_LIMIT
from rillstat.functions.periods import season
from rillstat.operators.audits import summarize_site_water_types
from rillstat.operators.cleaning import (
    parse_results,
    is_valid_result,
    filter_measurements,
)
from rillstat.session import map_concurrently

_REG_PARAM = 0.01
# Minimum fraction of site names a token must appear in to become a feature. This also bounds the vocabulary size.
_MIN_DOC_FREQUENCY = 0.005
# Task completion order affects the last digits of a fit, so probabilities are rounded for reproducibility.
_ROUND_DIGITS = 6


def _fit_predict_probability(
    train_df: DataFrame, test_df: DataFrame, output_col: str
) -> DataFrame:
    """Fit ``label`` on ``features`` in ``train_df`` and add the predicted probability to ``test_df``."""
    n, n_positive = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    if n_positive in (0, n):
        return test_df.withColumn(output_col, lit((n_positive + 1) / (n + 2)))
    model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(train_df)
    probability = F.round(vector_to_array(col("probability"))[1], _ROUND_DIGITS)
    return model.transform(test_df).select(
        *test_df.columns, probability.alias(output_col)
    )


def predict_water_type(
    raw_results: DataFrame, sites: DataFrame, n_folds: int = 4
) -> DataFrame:
    """Return each listed site's ``known_type`` and its groundwater probability, predicted from its name and values.

    To avoid target leakage, features use a site's results whether or not they have a water type,
    and each site is scored by a model trained on the other folds.
    """
    log_value = log(when(col("value_std") > 0, col("value_std")))
    features = {
        f"share_{name}": avg((season("sample_date") == name).cast("int"))
        for name in ("summer", "winter")
    }
    for chemical in CHEMICALS:
        chemical_log_value = when(col("chemical") == chemical, log_value)
        features |= {
            f"{chemical}_measured": signum(count(chemical_log_value)),
            f"{chemical}_count": log1p(count(chemical_log_value)),
            f"{chemical}_level": avg(chemical_log_value),
            f"{chemical}_spread": stddev_pop(chemical_log_value),
        }
    results = parse_results(raw_results).withColumn(
        "water_type", when(is_valid_result(), col("water_type"))
    )
    profiles = summarize_site_water_types(
        results, *(column.alias(name) for name, column in features.items())
    )
    tokens = split(lower(coalesce("site_name", lit(""))), r"\P{L}+")
    features_df = materialize(
        sites.select("site_id", array_distinct(tokens).alias("words"))
        .join(profiles.withColumnRenamed("main_type", "known_type"), "site_id", "left")
        .fillna(0.0, list(features))
    )

    vectorizer = CountVectorizer(
        inputCol="words", outputCol="name", minDF=_MIN_DOC_FREQUENCY, binary=True
    ).fit(features_df)
    assembler = VectorAssembler(inputCols=["name", *features], outputCol="features")
    examples = assembler.transform(vectorizer.transform(features_df)).select(
        "site_id",
        "known_type",
        "features",
        (col("known_type") == "groundwater").cast("double").alias("label"),
    )
    fold = pmod(xxhash64("site_id"), lit(n_folds))

    def score_fold(test_fold: int) -> DataFrame:
        train_df = examples.filter((fold != test_fold) & isnotnull("label"))
        return _fit_predict_probability(
            train_df, examples.filter(fold == test_fold), "p_groundwater"
        )

    predicted_type = when(col("p_groundwater") >= 0.5, "groundwater").otherwise(
        "surface_water"
    )
    scored = union_by_name(
        map_concurrently(sites.sparkSession, score_fold, range(n_folds))
    )
    return scored.select(
        "site_id", "known_type", "p_groundwater", predicted_type.alias("predicted_type")
    )


def predict_exceedance(
    results: DataFrame,
    year: int,
    chemical: str = "nitrate",
    threshold: float = NITRATE_LIMIT,
) -> DataFrame:
    """Return each site's predicted ``risk`` of exceeding ``threshold`` in ``year``, and the observed outcome.

    Only sites sampled both in and before ``year`` are scored. Each earlier site-year with prior
    history is a training example, with features computed only from the years before it.
    """
    value = col("value_std")
    log_value = log1p(greatest(value, lit(0.0)))
    site_years = (
        filter_measurements(results.filter(col("chemical") == chemical))
        .groupBy("site_id", "sample_year")
        .agg(
            count("*").alias("n"),
            count_if(value > threshold).alias("n_above"),
            F.max(value).alias("peak"),
            F.max(log_value).alias("log_peak"),
            F.sum(log_value).alias("log_sum"),
        )
        .withColumn("label", signum("n_above"))
    )
    site_window = Window.partitionBy("site_id").orderBy("sample_year")
    prior_years = site_window.rowsBetween(Window.unboundedPreceding, -1)
    n_before = F.sum("n").over(prior_years)
    prior_log_mean = F.sum("log_sum").over(prior_years) / n_before
    features = {
        "typical": prior_log_mean,
        "near_level": least(prior_log_mean, lit(math.log1p(threshold / 2))),
        "usual_peak": avg("log_peak").over(prior_years),
        "last_peak": lag("log_peak").over(site_window),
        "share_above": F.sum("n_above").over(prior_years) / n_before,
        "years_above": avg("label").over(prior_years),
        "sampling_rate": log(avg("n").over(prior_years)),
    }
    features_df = materialize(
        site_years.withColumns(
            {
                "n_before": n_before,
                "max_before": F.max("peak").over(prior_years),
                **features,
            }
        ).filter(col("n_before") > 0)
    )
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(features_df)
    sample_year = col("sample_year")
    scored = _fit_predict_probability(
        examples.filter(sample_year < year),
        examples.filter(sample_year == year),
        "risk",
    )
    return scored.select(
        "site_id",
        "n_before",
        "max_before",
        (col("n_above") > 0).alias("exceeded"),
        "risk",
    )
