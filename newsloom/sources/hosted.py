"""Clients for models served over the standard chat-completions and embeddings HTTP APIs."""

import json
import os
import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from newsloom.settings import CATEGORIES


class Task(NamedTuple):
    instructions: str
    max_tokens: int
    temperature: float = 0.0


_ROLE_PROMPT = "You work on a desk that curates Brazilian business news. Reply with one JSON object, in Portuguese. "
_CATEGORY_PROMPT = (
    f"A category is the first of these that fits: {', '.join(CATEGORIES)}. "
    "A company in financial distress always falls under one of the first two. "
)
_NEWSWORTHY_PROMPT = (
    "A story counts only if a named company has done or formally announced something that changes its debt, "
    "capital, control, cash or assets, and the text itself ties this to Brazil. Opinion, roundups of several "
    "companies, management changes, share prices, analyst calls, earnings, launches, interviews, plans and "
    "rumours don't count. A text cut short by a paywall is judged on what is there. "
)

TASKS = {
    "triage": Task(
        f"{_ROLE_PROMPT}{_NEWSWORTHY_PROMPT}{_CATEGORY_PROMPT}Fields: relevante (boolean), categoria (null unless relevant), "
        "justificativa (15 words at most).",
        max_tokens=200,
    ),
    "verify": Task(
        f"{_ROLE_PROMPT}A colleague accepted this story; check that decision and refuse when unsure. {_NEWSWORTHY_PROMPT}"
        f"{_CATEGORY_PROMPT}Fields: relevante_confirmado (boolean), categoria_correta, score_core, "
        "score_materialidade, observacao (15 words at most). Scores run from 0 to 100 and are 0 for a refusal. "
        "score_core is 85 or more for distress, 60 to 84 for large healthy deals, 30 to 59 for routine "
        "financing, and 40 at most for previews, interviews and plans. score_materialidade is 85 or more for "
        "billions, 60 to 84 for hundreds of millions, 30 to 59 for mid-sized sums and lower for the rest.",
        max_tokens=200,
    ),
    "dedup": Task(
        f"{_ROLE_PROMPT}Stories A and B are the same event if the same companies perform the same act, however the "
        "wording or figures vary. Another company, or a further act by the same one, is another event. "
        "Field: mesmo_evento (boolean).",
        max_tokens=60,
    ),
    "summary": Task(
        f"{_ROLE_PROMPT}Summarize the story soberly in 1,000 to 1,500 characters, with no name, date or number that "
        "the text lacks and no advice. Close with a short paragraph on what it might mean for the market, "
        f"hedged with 'pode indicar', 'tende a' or 'sinaliza'. {_CATEGORY_PROMPT}Keep the given category unless it "
        "is plainly wrong. Fields: resumo, categoria.",
        max_tokens=700,
        temperature=0.3,
    ),
}


@dataclass(frozen=True)
class Endpoint:
    """An HTTP endpoint for a hosted model.

    Attributes:
        url: The URL to POST requests to.
        name: The model name sent with each request.
        key_variable: The environment variable that holds the API key on the executors, if one is needed.
            The key itself is never serialized into a Spark plan.
        attempts: The maximum number of attempts per request. Rate limits, server errors and network errors
            are retried with exponential backoff.
    """

    url: str
    name: str
    key_variable: str | None = None
    attempts: int = 3
    timeout_seconds: float = 60

    def post(self, body: dict) -> dict:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        request = urllib.request.Request(
            self.url, json.dumps({"model": self.name, **body}).encode(), headers
        )
        for attempt in range(1, self.attempts + 1):
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout_seconds
                ) as response:
                    return json.load(response)
            except OSError as error:
                non_retryable = (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code < 500
                    and error.code != 429
                )
                if non_retryable or attempt == self.attempts:
                    raise
                time.sleep(2**attempt)
        raise ValueError("attempts must be positive")


class ChatModel(Endpoint):
    """A chat-completions client for the jobs in `newsloom.plans.models`."""

    def __call__(self, task: str, prompts: list[str]) -> list[str | BaseException]:
        with ThreadPoolExecutor(max_workers=4) as pool:
            futures = [
                pool.submit(self._complete, TASKS[task], prompt) for prompt in prompts
            ]
        return [future.exception() or future.result() for future in futures]

    def _complete(self, task: Task, prompt: str) -> str:
        messages = [
            {"role": "system", "content": task.instructions},
            {"role": "user", "content": prompt},
        ]
        params = {"max_tokens": task.max_tokens, "temperature": task.temperature}
        response = self.post(
            {"messages": messages, "response_format": {"type": "json_object"}, **params}
        )
        return response["choices"][0]["message"]["content"]


class EmbeddingModel(Endpoint):
    """An embeddings client for `newsloom.learning.embedding.embed_articles`."""

    def __call__(self, texts: list[str]) -> list[list[float]]:
        entries = sorted(
            self.post({"input": texts})["data"], key=lambda entry: entry["index"]
        )
        return [entry["embedding"] for entry in entries]
