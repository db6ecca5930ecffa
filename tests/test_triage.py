"""Tests for reply-, rule- and model-based triage. All replies, including malformed ones, are synthetic."""

import io
import json
import urllib.error
import uuid

import pytest
from newsloom.sources import hosted
from tests.support import article, rows_of

RELEVANT_REPLY = '{"relevante": true, "categoria": "ma"}'
IRRELEVANT_REPLY = '{"relevante": false, "justificativa": "Compilado"}'


def queued(news_id, headline=None, **overrides):
    return article(news_id, headline, status="triagem_llm", score="0", **overrides)


def audit(core_score, materiality_score, **overrides):
    scores = {"score_core": core_score, "score_materialidade": materiality_score}
    return json.dumps(
        {
            "relevante_confirmado": True,
            "categoria_correta": "emissao",
            **scores,
            **overrides,
        }
    )


def make_batch_recording_model(output_dir, fail_on=()):
    """Return a fake model that records each successful batch to a file, since it runs in separate worker processes."""
    output_dir.mkdir()

    def model(task, requests):
        if any(word in request for request in requests for word in fail_on):
            raise TimeoutError("no answer")
        (output_dir / uuid.uuid4().hex).write_text(json.dumps(requests))
        return [request.split()[1] for request in requests]

    return model


def read_recorded_batches(output_dir):
    return [
        [request.split()[1] for request in json.loads(path.read_text())]
        for path in output_dir.iterdir()
    ]


@pytest.fixture
def endpoint(monkeypatch):
    """Mock HTTP calls with a queue of responses and record the requests sent. Sets a dummy API key."""
    responses, sent_requests = [], []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        response = responses.pop(0)
        if isinstance(response, int):
            raise urllib.error.HTTPError(request.full_url, response, "error", {}, None)
        return io.BytesIO(json.dumps(response).encode())

    monkeypatch.setattr(hosted.urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(hosted.time, "sleep", lambda seconds: None)
    monkeypatch.setenv("TEST_MODEL_KEY", "made-up")
    return responses, sent_requests


def test_chat_model_retries_transient_errors_but_not_bad_requests(endpoint):
    responses, sent_requests = endpoint
    responses += [
        429,
        503,
        {"choices": [{"message": {"content": RELEVANT_REPLY}}]},
        400,
    ]
    model = hosted.ChatModel("https://models.example/chat", "small", "TEST_MODEL_KEY")
    assert model("triage", ["TÍTULO: Alfa"]) == [RELEVANT_REPLY]
    assert model("triage", ["TÍTULO: Beta"])[0].code == 400
    assert (
        len(sent_requests) == 4
        and sent_requests[0].get_header("Authorization") == "Bearer made-up"
    )
    assert json.loads(sent_requests[0].data)["messages"][1] == {
        "role": "user",
        "content": "TÍTULO: Alfa",
    }


def test_embedding_model_returns_vectors_in_input_order(endpoint):
    endpoint[0].append(
        {"data": [{"index": 1, "embedding": [2.0]}, {"index": 0, "embedding": [1.0]}]}
    )
    assert hosted.EmbeddingModel("https://models.example/embed", "small")(
        ["a", "b"]
    ) == [[1.0], [2.0]]
