"""Crash recovery tests: a job restarted after any write must reach the same state as an uninterrupted run."""

import pytest
from newsloom.plans import writes
from newsloom.sources.store import Store
from tests.support import (
    address,
    ago,
    article,
    make_embedding,
    embedded,
    collect_by_key,
    make_publication,
    write,
)

TABLES = {
    "raw_news": [
        article(
            f"n{n}",
            None,
            score=str(95 - n),
            primary_tag="ma",
            created_at=ago(days=4 + n % 2),
        )
        for n in range(9)
    ],
    "article_embeddings": [
        embedded(f"n{n}", make_embedding(*[0] * (n % 7), 1)) for n in range(9)
    ],
    "published_news": [
        make_publication(
            "old",
            slug="old",
            category="ma",
            file_path="old.md",
            published_at=ago(days=31),
        ),
        make_publication("young", slug="young", category="ma"),
    ],
    "sitemap_urls": [address("old", expires_at=ago(days=1)), address("orphan")],
    "published_writes": [
        write(1, "young", slug="moved"),
        write(2, "new", slug="young"),
        write(3, "new"),
    ],
}


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException to bypass `except Exception` handlers."""


def run_with_crash_on_write(table, job, desk, monkeypatch):
    original_write = Store._write

    def write_or_crash(store, name, *args):
        if name == table:
            raise SimulatedCrash
        return original_write(store, name, *args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Store, "_write", write_or_crash)
        desk.run(job)


@pytest.mark.parametrize("table", ["published_news", "write_ledger"])
def test_upsert_recovers_from_crash_in_one_parallel_write(desk, monkeypatch, table):
    desk.land(**TABLES)
    run_with_crash_on_write(table, writes.published_upsert, desk, monkeypatch)
    slugs = collect_by_key(desk.run(writes.published_upsert), "news_id", "slug")
    assert (
        slugs.keys() == {"old", "young", "new"}
        and slugs["young"] == "moved"
        and slugs["new"] != "young"
    )
    assert sorted(
        row.write_id for row in desk.store.read("write_ledger").collect()
    ) == [1, 2, 3]
