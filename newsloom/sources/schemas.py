"""Schemas, primary keys and constraints for all tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        ddl: Column definitions in DDL format, separated by a comma and a space.
        key: Primary key columns; empty for raw logs, which may contain duplicate rows.
        required: Additional non-nullable columns.
        unique: Additional columns with a unique constraint.
        allowed: The allowed values for each constrained column.
        defaults: Default values, as SQL literals, for columns that a writer omits.
        clustered_by: Columns that jobs filter on. Compaction sorts by them so that scans can skip most files.
    """

    ddl: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    clustered_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ", 1) for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @cached_property
    def schema(self) -> StructType:
        """The read schema, which supplies default values for columns missing from older files."""
        schema = StructType.fromDDL(self.ddl)
        for name, literal in self.defaults.items():
            schema[name].metadata = {
                "EXISTS_DEFAULT": f"CAST({literal} AS {self.types[name]})"
            }
        return schema

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to this table's schema, filling missing columns with their default or null."""
        input_columns = set(df.columns)
        if missing := {*self.key, *self.required} - input_columns - set(self.defaults):
            raise ValueError(f"rows lack the required columns {sorted(missing)}")
        return df.selectExpr(
            *(
                f"CAST({name if name in input_columns else self.defaults.get(name, 'NULL')} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )


# Raw input written by the collectors. Read-only for jobs.
LANDING_TABLES = {
    "feed_payloads": Table(
        "payload_id bigint, source_name string, rss_url string, fetched_at timestamp, http_status int, "
        "feed_xml string"
    ),
    "model_replies": Table(
        "reply_id bigint, news_id string, task string, replied_at timestamp, reply_text string"
    ),
    "article_pages": Table(
        "fetch_id bigint, news_id string, fetched_at timestamp, http_status int, html string"
    ),
    "published_writes": Table(
        "write_id bigint, sent_at timestamp, news_id string, headline string, summary string, "
        "summary_full string, slug string, file_path string, source_url string, image_url string, "
        "source_name string, category string, publication_status string, published_at string, "
        "embedding string"
    ),
    "known_pairs": Table(
        "id_a string, id_b string, is_duplicate boolean, labelled_at timestamp"
    ),
    "review_verdicts": Table(
        "review_id bigint, news_id string, reviewed_at timestamp, editor string, decision string, category string, "
        "score decimal(5,2), note string"
    ),
}

# Core state maintained by the pipeline.
MAINTAINED_TABLES = {
    "source_registry": Table(
        "source_name string, rss_url string, rss_active boolean, tier decimal(2,1)",
        key=("source_name",),
        required=("rss_url", "rss_active"),
        defaults={"rss_active": "true"},
    ),
    "raw_news": Table(
        "news_id string, status string, qa_flags string, passed_triage boolean, source_name string, "
        "source_url string, image_url string, headline_original string, summary_original string, "
        "raw_content string, primary_tag string, published_source_at timestamp, collected_at timestamp, "
        "created_at timestamp, updated_at timestamp, relevance_score decimal(5,2)",
        key=("news_id",),
        required=("status", "created_at", "updated_at", "relevance_score"),
        unique=("source_url",),
        allowed={
            "status": ("pending", "triagem_llm", "rejected", "approved", "published")
        },
        defaults={"status": "'pending'", "qa_flags": "''", "relevance_score": "0"},
        clustered_by=("status", "created_at", "news_id"),
    ),
    "article_embeddings": Table(
        "news_id string, embedded_at timestamp, embedding array<float>",
        key=("news_id",),
        required=("embedded_at",),
    ),
    "published_news": Table(
        "news_id string, headline string, summary string, summary_full string, slug string, "
        "file_path string, source_url string, image_url string, source_name string, category string, "
        "publication_status string, published_at timestamp, expired_at timestamp, embedding array<float>, "
        "created_at timestamp, updated_at timestamp",
        key=("news_id",),
        required=(
            "headline",
            "publication_status",
            "published_at",
            "created_at",
            "updated_at",
        ),
        unique=("slug", "source_url"),
        allowed={"publication_status": ("published", "expired")},
        defaults={"publication_status": "'published'"},
        clustered_by=("publication_status", "published_at", "news_id"),
    ),
    "expired_news": Table(
        "news_id string, headline string, summary string, slug string, file_path string, source_url string, "
        "source_name string, category string, published_at timestamp, expired_at timestamp",
        key=("news_id",),
        required=("headline",),
    ),
    "sitemap_urls": Table(
        "news_id string, url string, slug string, category string, status string, is_indexable boolean, "
        "published_at timestamp, expires_at timestamp, lastmod timestamp, sitemap_included_at timestamp, "
        "search_console_submitted_at timestamp, created_at timestamp, updated_at timestamp",
        key=("news_id",),
        required=(
            "url",
            "slug",
            "category",
            "status",
            "is_indexable",
            "published_at",
            "expires_at",
            "lastmod",
            "created_at",
            "updated_at",
        ),
        unique=("url",),
        allowed={"status": ("published", "expired", "deleted")},
        defaults={"status": "'published'", "is_indexable": "true"},
        clustered_by=("status", "expires_at", "news_id"),
    ),
    "sitemap_log": Table(
        "id bigint, run_type string, ran_at timestamp, url_count int, xml_hash string, robots_hash string, "
        "committed boolean, gsc_submitted_at timestamp, divergence_count int, error_message string",
        key=("id",),
        required=("run_type", "ran_at", "committed"),
        allowed={"run_type": ("sync_on_publish", "reconcile_expired", "gsc_submit")},
        defaults={"committed": "false"},
    ),
}

# Rejected input records, with the rejection reason.
QUARANTINE_TABLES = {
    "refused_feed_input": Table(
        "payload_id bigint, item_no int, source_name string, fetched_at timestamp, reason string",
        key=("payload_id", "item_no"),
    ),
    "refused_seeds": Table("source_name string, rss_url string, reason string"),
    "refused_export_rows": Table(
        "row_hash string, news_id string, reason string, cells string",
        key=("row_hash",),
    ),
    "refused_replies": Table(
        "reply_id bigint, news_id string, task string, reply_text string",
        key=("reply_id",),
    ),
    "refused_writes": Table(
        f"{LANDING_TABLES['published_writes'].ddl}, violations array<string>",
        key=("write_id",),
    ),
    "refused_addresses": Table(
        "news_id string, url string, reason string", key=("news_id", "url")
    ),
    "refused_documents": Table(
        "news_id string, file_path string, reason string", key=("news_id",)
    ),
    "refused_verdicts": Table(
        f"{LANDING_TABLES['review_verdicts'].ddl}, reason string", key=("review_id",)
    ),
}

# Other outputs of batch and streaming jobs, and the intermediate state they need to resume.
DERIVED_TABLES = {
    "parsed_payloads": Table(
        "payload_id bigint, source_name string, fetched_at timestamp, problem string, items array<struct<"
        "title:string,link:string,pub_date:string,description:string,content:string,enclosure_url:string,"
        "media_url:string>>",
        key=("payload_id",),
        clustered_by=("payload_id",),
    ),
    "model_calls": Table(
        "call_id bigint, news_id string, task string, model string, request string, judged_id string, "
        "replied_at timestamp, reply_text string, error string",
        clustered_by=("task", "model", "news_id"),
    ),
    "backtest_calls": Table(
        "call_id bigint, news_id string, task string, model string, prompt_version string, request string, "
        "judged_id string, replied_at timestamp, reply_text string, error string",
        clustered_by=("prompt_version", "task", "model", "news_id"),
    ),
    "backtest_reports": Table(
        "prompt_version string, model string, audit_model string, tested_at timestamp, old_outcome string, "
        "change string, articles bigint, invalid_answers bigint"
    ),
    "embedding_calls": Table(
        "news_id string, model string, request string, embedded_at timestamp, embedding array<float>, error string"
    ),
    "run_articles": Table("news_id string, is_new boolean"),
    "publish_decisions": Table(
        "news_id string, slot timestamp, outcome string, place int, dup_news_id string, sim double, keeper_id string, "
        "zone string, match_id string, request string, same_event boolean"
    ),
    "editions": Table(
        f"{MAINTAINED_TABLES['published_news'].ddl}, body_text string, content string"
    ),
    "markdown_export": Table(
        "news_id string, headline string, category string, image_url string, slug string, file_path string, "
        "content string",
        key=("news_id",),
    ),
    "file_removals": Table(
        "news_id string, file_path string, expired_at timestamp",
        ("file_path", "expired_at"),
    ),
    "site_documents": Table(
        "file_path string, news_id string, action string, synced_at timestamp, fingerprint string, content string",
        key=("file_path",),
        clustered_by=("file_path",),
    ),
    "site_changes": Table(
        "file_path string, news_id string, action string, synced_at timestamp"
    ),
    "sitemap_manifest": Table(
        "file_path string, fingerprint string, in_flux boolean", key=("file_path",)
    ),
    "checked_writes": Table(
        f"{QUARANTINE_TABLES['refused_writes'].ddl}, vector array<float>, stored_slug string, stored_source_url string",
        key=("write_id",),
    ),
    "write_ledger": Table(
        "write_id bigint, sent_at timestamp, news_id string, slug string, source_url string, "
        "violations array<string>, stored_slug string, stored_source_url string",
        key=("write_id",),
    ),
    "computed_embeddings": Table(
        "news_id string, model string, embedded_at timestamp, embedding array<float>, error string",
        key=("news_id",),
    ),
    "vector_index": Table(
        "id string, cells array<bigint>, vector binary, updated_at timestamp",
        key=("id",),
    ),
    "migrated_vectors": Table(
        "table_name string, news_id string, text_origin string, old_size int, vector_norm double",
        key=("table_name", "news_id"),
    ),
    "threshold_reports": Table(
        "model string, migrated_at timestamp, phase string, threshold string, current_value double, "
        "lower_bound double, upper_bound double, in_range boolean"
    ),
    "duplicate_thresholds": Table(
        "adopted_at timestamp, model string, migration int, calibrated boolean, "
        "sim_high double, sim_low double, trgm_high double, "
        "sim_high_from double, sim_low_from double, sim_to double, trgm_high_from double, "
        "former_sim_high double, former_sim_low double, former_trgm_high double"
    ),
    "triage_queue": Table(
        "news_id string, primary_tag string, relevance_score decimal(5,2)", ("news_id",)
    ),
    "triage_decisions": Table(
        "news_id string, triage_reply_id bigint, status string, passed_triage boolean, primary_tag string, "
        "relevance_score decimal(5,2)",
        key=("news_id",),
    ),
    "recent_vectors": Table("id string, vector array<float>, at bigint", key=("id",)),
    "duplicate_verdicts": Table(
        "news_id string, zone string, dup_news_id string, sim double", ("news_id",)
    ),
    "slot_entries": Table(
        "slot timestamp, news_id string, relevance_score decimal(5,2), tier decimal(2,1), created_at timestamp, "
        "competes boolean, version int",
        clustered_by=("slot", "news_id"),
    ),
    "slot_standings": Table(
        "slot timestamp, place int, news_id string, relevance_score decimal(5,2), tier decimal(2,1), "
        "created_at timestamp, contenders bigint",
        key=("slot", "place"),
    ),
    "sitemap_health": Table(
        "run_date date, run_type string, runs bigint, commits bigint, errors bigint, max_divergence bigint, "
        "last_url_count int, last_xml_hash string",
        key=("run_date", "run_type"),
    ),
    "failed_polls": Table(
        "payload_id bigint, source_name string, fetched_at timestamp, http_status int",
        key=("payload_id",),
    ),
    "feed_outages": Table(
        "source_name string, started_at timestamp, ended_at timestamp, failed_polls bigint, timeouts bigint",
        key=("source_name", "started_at"),
    ),
    "model_quality": Table(
        "model string, trained_at timestamp, metric string, value double, test_rows bigint"
    ),
}

TABLES = LANDING_TABLES | MAINTAINED_TABLES | QUARANTINE_TABLES | DERIVED_TABLES
