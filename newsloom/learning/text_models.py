"""Relevance, category and score models, trained on past decisions using only text features.

Each job trains on articles created before the holdout period, saves the model under ``models`` in the state
directory, scores the holdout articles with the reloaded model and records its metric in ``model_quality``.
"""

from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    concat,
    concat_ws,
    expr,
    floor,
    isnotnull,
    lit,
    log10,
    lower,
    regexp_extract_all,
)

from newsloom.folders import materialize, repartition_if_small
from newsloom.functions.text import WORD, or_empty
from newsloom.learning import training
from newsloom.learning.training import DECIMALS, HOLDOUT_DAYS
from newsloom.operators.rules import extract_max_amount
from newsloom.settings import CATEGORIES, DEFAULT_SETTINGS, Settings
from newsloom.sources.store import Store

# Feature hashing keeps the model size independent of the vocabulary size.
NUM_HASH_FEATURES = 1 << 16

AMOUNT_TOKEN = "<amount>"

# Few words are predictive, so regularization favours sparse weights. Standardization would inflate rare words.
ELASTIC_NET_PARAMS = {"elasticNetParam": 0.7, "standardization": False}


class PredictionTask(NamedTuple):
    """A supervised task: a ``label`` expression with values in ``labels``, and a ``wanted`` filter for rows to score."""

    name: str
    label: str
    labels: range
    estimator: Estimator
    wanted: str = "true"


def tokens() -> Column:
    """Return an article's distinct words, its headline words again, and its largest amount's order of magnitude."""

    def distinct_words(text: Column) -> Column:
        return array_distinct(regexp_extract_all(lower(text), lit(WORD), 0))

    full_text = concat_ws(" ", "headline_original", "summary_original", "raw_content")
    magnitude = concat_ws(
        ":", lit(AMOUNT_TOKEN), floor(log10(extract_max_amount(full_text)))
    )
    return concat(
        distinct_words(full_text),
        distinct_words(or_empty("headline_original")),
        array(magnitude),
    )


def _fit_and_predict(
    store: Store, task: PredictionTask, settings: Settings, holdout_days: int
) -> DataFrame:
    """Train on labelled articles before the holdout period and score the holdout articles matching ``task.wanted``."""
    input_columns = {"label": expr(task.label).cast("double"), "tokens": tokens()}
    articles = repartition_if_small(store.read("raw_news")).withColumns(input_columns)
    is_train = col("created_at") < training.holdout_start(settings, holdout_days)

    def fit() -> PipelineModel:
        train_df = articles.filter(is_train & isnotnull("label"))
        examples = materialize(
            training.add_smoothing_examples(
                train_df, task.labels, tokens=lit([AMOUNT_TOKEN])
            )
        )
        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
        )
        return Pipeline(stages=[hashing_tf, task.estimator.setWeightCol("weight")]).fit(
            examples
        )

    model = training.load_or_fit_model(
        store, f"{task.name}-{holdout_days}d", settings, fit
    )
    return model.transform(articles.filter(~is_train).filter(task.wanted))


def relevance_learned(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Predict each recent article's probability of passing initial triage, to rank it before any paid model call."""
    store = Store(spark, tables_dir, settings)
    task = PredictionTask(
        name="relevance",
        label="passed_triage",
        labels=range(2),
        estimator=LogisticRegression(maxIter=15, regParam=0.001, **ELASTIC_NET_PARAMS),
    )
    scored = _fit_and_predict(store, task, settings, holdout_days)
    predictions = materialize(
        scored.select(
            "news_id", "label", training.positive_probability().alias("probability")
        )
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    training.record_model_quality(store, task.name, predictions, evaluator, settings)
    return predictions.selectExpr(
        "news_id",
        "boolean(label) AS actual",
        "probability",
        "probability >= 0.5 AS predicted",
    )


def category_learned(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Predict an event category, with a confidence, for each recent article that is queued or has passed triage."""
    store = Store(spark, tables_dir, settings)
    task = PredictionTask(
        name="category",
        label=f"nullif(array_position(array{CATEGORIES}, primary_tag), 0) - 1",
        labels=range(len(CATEGORIES)),
        estimator=LogisticRegression(
            maxIter=20, regParam=0.002, family="multinomial", **ELASTIC_NET_PARAMS
        ),
        wanted="passed_triage OR status = 'triagem_llm'",
    )
    scored = _fit_and_predict(store, task, settings, holdout_days)
    confidence = F.round(
        array_max(vector_to_array(col("probability"))), DECIMALS
    ).alias("confidence")
    predictions = materialize(
        scored.select("news_id", "label", "prediction", confidence)
    )
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    training.record_model_quality(store, task.name, predictions, evaluator, settings)
    return predictions.selectExpr(
        "news_id",
        f"get(array{CATEGORIES}, int(label)) AS actual",
        f"get(array{CATEGORIES}, int(prediction)) AS predicted",
        "confidence",
    )


def score_learned(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Predict the relevance score of each recent article that is queued or already scored."""
    store = Store(spark, tables_dir, settings)
    task = PredictionTask(
        name="score",
        label="if(relevance_score > 0, relevance_score, NULL)",
        labels=range(0, 101, 100),
        estimator=LinearRegression(maxIter=100, regParam=0.02, **ELASTIC_NET_PARAMS),
        wanted="relevance_score > 0 OR status = 'triagem_llm'",
    )
    clamped = f"round(least(greatest(prediction, 0), 100), {DECIMALS}) AS prediction"
    predictions = materialize(
        _fit_and_predict(store, task, settings, holdout_days).selectExpr(
            "news_id", "label", clamped
        )
    )
    training.record_model_quality(
        store, task.name, predictions, RegressionEvaluator(metricName="mae"), settings
    )
    return predictions.selectExpr(
        "news_id", "CAST(label AS decimal(5,2)) AS actual", "prediction AS predicted"
    )
