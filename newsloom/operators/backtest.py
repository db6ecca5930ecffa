"""Backtest alternative models or prompts against historical triage decisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from newsloom.operators.selection import EVER_APPROVED
from newsloom.settings import Settings

TEXT_COLUMNS = ("news_id", "headline_original", "summary_original", "raw_content")


def get_decided_articles(pool: DataFrame) -> DataFrame:
    """Return all articles ever approved or rejected by the model passes, with the decision as ``old_outcome``."""
    outcome = f"""CASE WHEN {EVER_APPROVED} THEN 'approved'
                       WHEN status = 'rejected' AND startswith(qa_flags, 'rejected_triagem') THEN 'triage_rejected'
                       WHEN status = 'rejected' AND startswith(qa_flags, 'rejected_verifica') THEN 'verify_rejected'
                  END"""
    return pool.withColumn("old_outcome", expr(outcome)).filter(
        "old_outcome IS NOT NULL"
    )


def compare_outcomes(
    history: DataFrame, pass_results: DataFrame, settings: Settings
) -> DataFrame:
    """Compare `get_decided_articles` output with new, validated ``pass_results`` and classify each ``change``.

    An ``invalid`` response rejects the article, as it would in triage. An article with no response yet has a null
    new outcome, and its change is 'unanswered'.
    """
    return history.join(pass_results, "news_id", "left").selectExpr(
        "news_id",
        "old_outcome",
        """CASE WHEN first_verdict != 'passed' THEN 'triage_rejected' WHEN second_verdict = 'approved' THEN 'approved'
                WHEN second_verdict IS NOT NULL THEN 'verify_rejected' END AS new_outcome""",
        "second_category AS new_category",
        "if(new_outcome = 'approved', score, NULL) AS new_score",
        f"""CASE WHEN new_outcome IS NULL THEN 'unanswered'
                 WHEN old_outcome != 'approved' THEN if(new_outcome = 'approved', 'gained', 'still_rejected')
                 WHEN new_outcome != 'approved' THEN 'lost'
                 WHEN new_score >= {settings.gate} AND relevance_score < {settings.gate} THEN 'gate_up'
                 WHEN new_score < {settings.gate} AND relevance_score >= {settings.gate} THEN 'gate_down'
                 WHEN new_category = primary_tag THEN 'same' ELSE 'recategorized' END AS change""",
        "('invalid' IN (first_verdict, second_verdict)) IS TRUE AS invalid",
    )


def summary(changes: DataFrame) -> DataFrame:
    """Count the articles and invalid responses in `compare_outcomes` output by old outcome and change."""
    grouped = changes.groupBy("old_outcome", "change")
    return grouped.agg(
        expr("count(*) AS articles"), expr("count_if(invalid) AS invalid_answers")
    )
