"""Helpers for building small test datasets and comparing results."""

import math
import os
import uuid
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from newsloom.settings import DEFAULT_SETTINGS
from newsloom.sources.schemas import LANDING_TABLES, MAINTAINED_TABLES, TABLES
from newsloom.sources.store import Store

NOW = DEFAULT_SETTINGS.as_of


def ago(**elapsed):
    return NOW - timedelta(**elapsed)


def get_sample_dir(scale: str = "sf0.01") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_rows(tables_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()


def rows_of(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result if isinstance(result, list) else result.to_pylist()


def collect_by_key(result, key: str, *columns: str) -> dict:
    """Collect a result into a dict keyed by ``key``, which must be unique.

    Each value is a scalar for one column, a tuple for several, or the whole row if no columns are given.
    """
    rows = rows_of(result)
    values = [tuple(row[name] for name in columns) or row for row in rows]
    mapping = {
        row[key]: value[0] if len(columns) == 1 else value
        for row, value in zip(rows, values)
    }
    assert len(mapping) == len(rows), f"{key} repeats"
    return mapping


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, abs_tol=1e-10) or (math.isnan(a) and math.isnan(b))
    return a == b or repr(a) == repr(b)


def assert_same_rows(actual, expected) -> None:
    """Assert that two results match on the expected columns, ignoring row order and with a tolerance for doubles."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    columns = list(expected[0]) if expected else []

    def sort_key(row):
        return [
            str(round(row[name], 6) if isinstance(row[name], float) else row[name])
            for name in columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"(actual, expected) differ in the row of {expected_row[columns[0]]}: {mismatches}"


def run_sql(query: str, tables_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query)).to_pylist()


def assert_same_as_sql(actual, query: str, tables_dir: str) -> None:
    assert_same_rows(actual, run_sql(query, tables_dir))


def make_embedding(*leading_values: float) -> list[float]:
    """Return the given values zero-padded to the configured embedding dimension."""
    return [
        *map(float, leading_values),
        *[0.0] * (DEFAULT_SETTINGS.dimensions - len(leading_values)),
    ]


def article(
    news_id: str,
    headline: str | None = None,
    status: str = "approved",
    score="90",
    **overrides,
) -> dict:
    timestamps = {"created_at": ago(hours=5), "updated_at": ago(hours=5)}
    fields = {
        "headline_original": headline,
        "status": status,
        "qa_flags": "",
        "relevance_score": Decimal(score),
    }
    return {"news_id": news_id, **fields, **timestamps, **overrides}


def make_publication(
    news_id: str, headline: str = "", embedding=None, **overrides
) -> dict:
    timestamps = dict.fromkeys(
        ("published_at", "created_at", "updated_at"), ago(days=1)
    )
    fields = {
        "headline": headline,
        "embedding": embedding,
        "publication_status": "published",
    }
    return {"news_id": news_id, **fields, **timestamps, **overrides}


def embedded(news_id: str, embedding, **overrides) -> dict:
    return {
        "news_id": news_id,
        "embedding": embedding,
        "embedded_at": ago(hours=1),
        **overrides,
    }


def reply(
    reply_id: int, news_id: str, task: str, text: str | None, **overrides
) -> dict:
    fields = {
        "news_id": news_id,
        "task": task,
        "reply_text": text,
        "replied_at": ago(hours=1),
    }
    return {"reply_id": reply_id, **fields, **overrides}


def address(news_id: str, **overrides) -> dict:
    timestamps = dict.fromkeys(
        ("published_at", "lastmod", "created_at", "updated_at"), ago(days=1)
    )
    url_fields = {
        "url": f"https://portal.example/noticias/ma/{news_id}",
        "slug": news_id,
        "category": "ma",
    }
    status_fields = {
        "status": "published",
        "is_indexable": True,
        "expires_at": ago(days=-29),
    }
    return {
        "news_id": news_id,
        **url_fields,
        **status_fields,
        **timestamps,
        **overrides,
    }


def make_feed_payload(
    payload_id: int, feed_xml: str | None = None, source_name: str = "Alfa", **overrides
) -> dict:
    fields = {
        "source_name": source_name,
        "rss_url": "https://alfa.example/rss",
        "feed_xml": feed_xml,
    }
    return {
        "payload_id": payload_id,
        **fields,
        "fetched_at": ago(hours=2),
        "http_status": 200,
        **overrides,
    }


def feed(source_name: str, active: bool = True, tier: str | None = None) -> dict:
    fields = {
        "rss_url": "https://feed.example/rss",
        "rss_active": active,
        "tier": tier and Decimal(tier),
    }
    return {"source_name": source_name, **fields}


def page(fetch_id: int, news_id: str, html: str | None, **overrides) -> dict:
    fields = {
        "news_id": news_id,
        "html": html,
        "fetched_at": ago(hours=1),
        "http_status": 200,
    }
    return {"fetch_id": fetch_id, **fields, **overrides}


def write(write_id: int, news_id: str | None, **overrides) -> dict:
    fields = {
        "headline": "Título",
        "publication_status": "published",
        "published_at": "2025-03-30T10:00:00Z",
    }
    return {
        "write_id": write_id,
        "news_id": news_id,
        "sent_at": ago(minutes=1000 - write_id),
        **fields,
        **overrides,
    }


def make_recording_model(record_dir: Path, response_fn):
    """Return a fake language model that records each request and replies with ``response_fn(task, request)``.

    Requests are recorded as files because the model runs in other processes.
    """
    record_dir.mkdir()

    def model(task, requests):
        for request in requests:
            (record_dir / uuid.uuid4().hex).write_bytes(request.encode())
        return [response_fn(task, request) for request in requests]

    return model


def read_recorded_requests(record_dir: Path) -> list[str]:
    return sorted(path.read_bytes().decode() for path in record_dir.iterdir())


class Desk:
    """Test environment with a table directory and its own state directory, which persists across job runs."""

    def __init__(self, spark: SparkSession, root: Path, tables_dir: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir or str(root / "tables")
        self.site = root / "site"
        self.settings = replace(
            DEFAULT_SETTINGS, state_dir=str(root / "state"), site_dir=str(self.site)
        )
        for name in LANDING_TABLES | MAINTAINED_TABLES:
            (root / "tables" / f"{name}.parquet").mkdir(parents=True, exist_ok=True)

    @property
    def store(self) -> Store:
        return Store(self.spark, self.tables_dir, self.settings)

    def land(self, **tables: list[dict]) -> "Desk":
        """Append one Parquet file to each named table, with a later modification time than the previous files."""
        for name, rows in tables.items():
            table_dir = Path(self.tables_dir) / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            file_index = len(list(table_dir.iterdir()))
            schema = to_arrow_schema(DataType.fromDDL(TABLES[name].ddl))
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                table_dir / f"{file_index:04d}.parquet",
            )
            os.utime(
                table_dir / f"{file_index:04d}.parquet",
                (NOW.timestamp() + file_index,) * 2,
            )
        return self

    def run(self, plan, **kwargs) -> list[dict]:
        """Run a job or report. Keyword arguments that name a setting override it; the rest are passed to ``plan``."""
        overrides = {
            name: kwargs.pop(name)
            for name in list(kwargs)
            if hasattr(self.settings, name)
        }
        return rows_of(
            plan(
                self.spark,
                self.tables_dir,
                replace(self.settings, **overrides),
                **kwargs,
            )
        )

    def table(self, name: str) -> list[dict]:
        return rows_of(self.store.read(name))

    def snapshot(self, *names: str) -> dict:
        return {name: sorted(map(repr, self.table(name))) for name in names}

    def site_files(self) -> dict[str, bytes]:
        return {
            str(path.relative_to(self.site)): path.read_bytes()
            for path in self.site.rglob("*.*")
        }
