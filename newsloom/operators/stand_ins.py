"""Offline stubs for hosted models, for running jobs without network access or API costs.

Stubs are much less accurate than real models. Their saved replies apply only to the job configured to use
them, or when the ``stand_in`` setting names them, and never override a real model's reply.
"""

import hashlib
import re
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, to_json

from newsloom.operators import editorial, rules
from newsloom.settings import Settings

SAME_EVENT_TRIGRAM_THRESHOLD = 0.25


@dataclass(frozen=True)
class StandIn:
    """A model stub built on Spark expressions. Each task's function adds a ``result`` to articles with a ``request``."""

    name: str
    answers: Mapping[str, Callable[[DataFrame], DataFrame]]


def _with_json_result(rows: DataFrame, **fields: str | Column) -> DataFrame:
    columns = (
        expr(value) if isinstance(value, str) else value for value in fields.values()
    )
    return rows.withColumn(
        "result",
        to_json(struct(*(column.alias(name) for name, column in zip(fields, columns)))),
    )


def _triage_by_terms(rows: DataFrame) -> DataFrame:
    classified = rules.classify(rows)
    return _with_json_result(
        classified,
        relevante="verdict = 'relevant'",
        categoria="category",
        justificativa="verdict",
    )


def _audit_by_amount(rows: DataFrame) -> DataFrame:
    return _with_json_result(
        rules.score(rows, "first_category"),
        relevante_confirmado="NOT capped",
        categoria_correta="first_category",
        score_core="if(capped, 0, score_core)",
        score_materialidade="if(capped, 0, score_materiality)",
        observacao="if(capped, 'tentative', 'concrete')",
    )


def _confirm_at_band_tops(rows: DataFrame) -> DataFrame:
    band_max = "int(substring_index({}, '-', -1))".format
    return _with_json_result(
        rules.score(rows, "first_category", texts=("request",)),
        relevante_confirmado="true",
        categoria_correta="first_category",
        score_core=f"least({band_max('core_band')}, if(capped, {rules.TENTATIVE_CORE_SCORE_CAP}, NULL))",
        score_materialidade=band_max("materiality_band"),
    )


def _make_summary_task(
    summarize: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: _with_json_result(
        summarize(rows), resumo="summary_full", categoria="primary_tag"
    )


# Rule-based approximation of the editorial policy.
OFFLINE_RULES = StandIn(
    "offline_rules",
    {
        "triage": _triage_by_terms,
        "verify": _audit_by_amount,
        "dedup": lambda rows: _with_json_result(
            rules.adjudicate(rows), mesmo_evento="same_event"
        ),
        "summary": _make_summary_task(editorial.hedged_summaries),
    },
)

# Confirms everything that passes triage and uses extractive summaries, so test runs publish many articles.
LENIENT_RULES = StandIn(
    "lenient_rules",
    {
        "triage": _triage_by_terms,
        "verify": _confirm_at_band_tops,
        "dedup": lambda rows: _with_json_result(
            rows, mesmo_evento=col("trgm") >= SAME_EVENT_TRIGRAM_THRESHOLD
        ),
        "summary": _make_summary_task(editorial.extractive_summaries),
    },
)


def dry_run(task: str, requests: list[str]) -> list[str]:
    """Return each request's SHA-256 instead of calling a model, to preview what would be sent."""
    return [hashlib.sha256(request.encode()).hexdigest() for request in requests]


def word_lengths(texts: list[str]) -> np.ndarray:
    """Embed texts offline by feature hashing: each distinct lowercased word adds its length to its CRC-32 bucket."""
    vectors = np.zeros((len(texts), Settings.dimensions), np.float32)
    for vector, text in zip(vectors, texts):
        for word in set(re.findall(r"[^\W_]+", text.lower())):
            vector[zlib.crc32(word.encode()) % len(vector)] += len(word)
    return vectors


STUB_MODEL_NAMES = (OFFLINE_RULES.name, LENIENT_RULES.name, dry_run.__name__)
