"""Backtest alternative triage models or prompts against all historical decisions before deployment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from newsloom.folders import materialize, repartition_if_small
from newsloom.operators import backtest, triage
from newsloom.operators.inference import LanguageModel, model_name
from newsloom.operators.stand_ins import LENIENT_RULES, StandIn
from newsloom.plans.models import ask
from newsloom.settings import DEFAULT_SETTINGS, Settings
from newsloom.sources.store import Store


def triage_backtest(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    model: LanguageModel | StandIn = LENIENT_RULES,
    audit_model: LanguageModel | StandIn | None = None,
    prompt_version: str = "current",
) -> DataFrame:
    """Rerun triage on all decided articles and return the changes in approval, category and score gate result.

    ``model`` runs the first pass, and also the second unless ``audit_model`` is given. Both receive only the text
    columns. Replies are cached in ``backtest_calls`` by ``prompt_version``, so a restart sends only missing or failed
    requests. Summary counts are written to ``backtest_reports``. ``raw_news`` and other jobs' replies are unchanged.
    """
    store = Store(spark, tables_dir, settings)
    verify_model = audit_model or model
    history = backtest.get_decided_articles(store.read("raw_news"))
    texts = repartition_if_small(history.select(*backtest.TEXT_COLUMNS))
    triage_replies = materialize(
        ask(store, texts, "triage", model, settings, trial=prompt_version)
    )
    passed_triage = (
        triage.read_passes(triage.latest_passes(triage_replies), settings)
        .select("news_id", "first_category")
        .dropna()
    )
    verify_replies = ask(
        store,
        texts.join(passed_triage, "news_id"),
        "verify",
        verify_model,
        settings,
        trial=prompt_version,
    )
    pass_results = triage.read_passes(
        triage.latest_passes(triage_replies.union(verify_replies)), settings
    )
    changes = materialize(backtest.compare_outcomes(history, pass_results, settings))

    trial_key = {
        "prompt_version": prompt_version,
        "model": model_name(model),
        "audit_model": model_name(verify_model),
    }
    trial_columns = [lit(value).alias(name) for name, value in trial_key.items()]
    report = backtest.summary(changes).select(
        "*", *trial_columns, lit(settings.as_of).alias("tested_at")
    )
    other_trials = store.read("backtest_reports").filter(
        struct(*trial_key) != struct(*trial_columns)
    )
    store.replace("backtest_reports", other_trials.unionByName(report))
    return changes.drop("invalid")
