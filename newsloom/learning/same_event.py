"""An offline same-event classifier for borderline article pairs, trained on hand-labelled pairs."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, expr, greatest, lit, log1p

from newsloom.folders import materialize
from newsloom.functions.text import jaccard, words
from newsloom.functions.times import seconds_between
from newsloom.learning import training
from newsloom.learning.training import HOLDOUT_DAYS
from newsloom.operators.calibration import labelled_pairs
from newsloom.settings import DEFAULT_SETTINGS, Settings
from newsloom.sources.store import Store


def pair_features() -> list[Column]:
    """Return the feature columns for an article pair. Each is non-null and symmetric in the two articles."""
    days_apart = F.abs(seconds_between("published_at_a", "published_at_b")) / 86_400
    return [
        expr("zeroifnull(sim)"),
        expr("double(sim IS NULL)"),
        col("trgm"),
        jaccard(words("summary_a"), words("summary_b")),
        expr("zeroifnull(double(category_a != category_b))"),
        log1p(days_apart),
    ]


def same_event_learned(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Predict the probability that both articles of each recent curated pair report the same event.

    The model is trained on pairs whose articles were both published before the holdout period. It is saved under
    ``models`` in the state directory, and its metric on the holdout pairs is appended to ``model_quality``.
    """
    store = Store(spark, tables_dir, settings)
    tables = store.read("known_pairs"), store.read("published_news")
    pairs = labelled_pairs(
        *tables, settings.dimensions, "summary", "category", "published_at"
    )
    is_train = greatest("published_at_a", "published_at_b") < training.holdout_start(
        settings, holdout_days
    )
    features = pair_features()
    featurized = materialize(
        pairs.select(
            "id_a",
            "id_b",
            expr("double(is_duplicate) AS label"),
            array_to_vector(array(*features)).alias("features"),
            is_train.alias("is_early"),
        )
    )

    def fit() -> PipelineModel:
        zero_vector = array_to_vector(array_repeat(lit(0.0), len(features)))
        examples = training.add_smoothing_examples(
            featurized.filter("is_early AND label IS NOT NULL"),
            range(2),
            features=zero_vector,
        )
        return Pipeline(
            stages=[LogisticRegression(maxIter=15, regParam=0.01, weightCol="weight")]
        ).fit(examples)

    model = training.load_or_fit_model(
        store, f"same_event-{holdout_days}d", settings, fit
    )
    scored = model.transform(featurized.filter("NOT is_early")).withColumn(
        "probability", training.positive_probability()
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    training.record_model_quality(store, "same_event", scored, evaluator, settings)
    return scored.selectExpr(
        "id_a",
        "id_b",
        "boolean(label) AS actual",
        "probability",
        "probability >= 0.5 AS same_event",
    )
