"""Merge-on-read tables on plain Parquet.

A table's base data is the landing path ``<tables_dir>/<name>.parquet``, which is never modified. Each write
adds a numbered Parquet directory under ``<state_dir>/<name>/`` containing only the changed rows, so a job that
updates a thousand articles writes a thousand rows regardless of table size. A directory is committed once Spark
writes its ``_SUCCESS`` marker, so writes are atomic and previously read DataFrames stay valid.
Each table supports only one writer at a time.
"""

import json
import threading
import uuid
from collections.abc import Mapping
from dataclasses import replace
from functools import cached_property
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newsloom import folders
from newsloom.relational import union_all, exclude_existing_keys
from newsloom.session import SMALL_ARROW_BATCH_CONF, configured
from newsloom.settings import DEFAULT_SETTINGS, Settings
from newsloom.sources.schemas import LANDING_TABLES, MAINTAINED_TABLES, TABLES

COMPACTION_THRESHOLD = 20
JOINT_COMMIT_SUFFIX = ".joint"


class Commit(NamedTuple):
    """A committed write: 'append' inserts new keys, 'upsert' merges by key, 'replace' overwrites the table."""

    number: int
    kind: str
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Commit":
        number, kind, *label = path.rsplit("/", 1)[1].split("-", 2)
        return cls(int(number), kind, "".join(label), path)


class Store:
    """Reads tables with their declared schemas and commits changes to them.

    A write's optional ``label`` is an idempotency key: the write is skipped if the table already has a commit
    with that label, so it is safe to retry a step or replay a micro-batch. Writes return the rows as stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        if not folders.exists(spark, tables_dir):
            raise FileNotFoundError(f"no folder of tables at {tables_dir}")
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self._state_dir = settings.state_dir
        self._site_dir = settings.site_dir
        self._lock = threading.Lock()

    @property
    def state_dir(self) -> str:
        with self._lock:
            if self._state_dir is None:
                self._state_dir = folders.create_scratch_dir(self.spark)
        return self._state_dir

    @cached_property
    def site_dir(self) -> str:
        return folders.qualify_path(
            self.spark, self._site_dir or f"{self.state_dir}/site"
        )

    def shared(self, settings: Settings) -> Settings:
        """Return settings that let another job share this store's state directory, even in a dry run."""
        return replace(settings, state_dir=self.state_dir)

    def has(self, name: str) -> bool:
        """Return whether a table has landing data or any commits."""
        return folders.exists(self.spark, self._landed(name)) or bool(
            self._current(name)
        )

    def create(self, name: str) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.has(name):
            self.append(name, self._scan(name, []))

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. A missing input table is an error; a missing derived table is empty."""
        table, commits = TABLES[name], self._current(name)
        df = self._first_versions(name, commits)
        if upsert_paths := [
            commit.path for commit in commits if commit.kind == "upsert"
        ]:
            key = list(table.key)
            upserts_df = self.spark.read.schema(f"{table.ddl}, commit_no int").parquet(
                *upsert_paths
            )
            latest_df = (
                upserts_df.groupBy(key).max("commit_no")
                if len(upsert_paths) > 1
                else upserts_df.select(*key, "commit_no")
            )
            # Spark pushes downstream semi joins through an outer join and an explode, so they run before any shuffle.
            # Using an anti join or a filter here would block that pushdown.
            versions_df = union_all([df, upserts_df]).join(
                latest_df.toDF(*key, "last_no"), key, "left"
            )
            df = versions_df.selectExpr(
                *table.columns, "explode(if(commit_no <=> last_no, array(0), NULL))"
            ).drop("col")
        return df

    def ever_held(self, name: str) -> DataFrame:
        """Return all row versions since the last compaction, without merging them as `read` does."""
        commits = self._current(name)
        upserts_df = self.rows_of(
            name, [commit for commit in commits if commit.kind == "upsert"]
        )
        return self._first_versions(name, commits).union(upserts_df)

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's landing rows and the rows that jobs write to it, each oldest first.

        Each update emits the row again with a higher ``commit_no``; landing rows have a ``commit_no`` of 0.
        Compactions and partial output from failed writes are skipped.
        """
        if name in LANDING_TABLES | MAINTAINED_TABLES and not self.has(name):
            raise FileNotFoundError(f"{self._landed(name)} doesn't exist")
        reader = self.spark.readStream.schema(f"{TABLES[name].ddl}, commit_no int")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern so that the path can be either a single file or a directory.
        landing_df = reader.parquet(f"{self.tables_dir}/{name}[.]parquet").withColumn(
            "commit_no", lit(0)
        )
        if name in LANDING_TABLES:
            return landing_df
        uncommitted = (
            attempt
            for attempt in self._attempts(name)
            if not self._is_finished(attempt)
        )
        failed_numbers = [
            attempt.number
            for attempt in uncommitted
            if folders.glob(self.spark, f"{attempt.path}/part-*")
        ]
        changes_df = reader.parquet(
            f"{self.state_dir}/{name}/????????-{{append,upsert}}*"
        )
        return landing_df.union(
            changes_df.filter(~col("commit_no").isin(failed_numbers))
        )

    def append(self, name: str, rows: DataFrame, label: str = "") -> DataFrame:
        """Append rows. The caller must ensure that their keys are not already in the table."""
        return self._write(name, "append", rows, label)

    def insert_new(self, name: str, rows: DataFrame, label: str = "") -> DataFrame:
        """Insert rows whose keys are not in the table, leaving existing rows unchanged."""
        if self.has(name):
            rows = exclude_existing_keys(rows, self.read(name), list(TABLES[name].key))
        return self.append(name, rows, label)

    def upsert(self, name: str, rows: DataFrame, label: str = "") -> DataFrame:
        """Insert or overwrite whole rows by key. ``rows`` must contain at most one row per key."""
        return self._write(name, "upsert", rows, label)

    def upsert_together(self, changes: Mapping[str, DataFrame], label: str) -> None:
        """Upsert into several tables atomically: either all writes become visible at once or none do."""
        transaction_label = f"{label}.{uuid.uuid4().hex}{JOINT_COMMIT_SUFFIX}"
        for name, rows in changes.items():
            self.upsert(name, rows, transaction_label)
        self.note(transaction_label)

    def replace(self, name: str, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows``."""
        return self._write(name, "replace", rows, label)

    def written(self, name: str, label: str) -> DataFrame | None:
        """Return the rows of the commits matching ``label`` (``*`` is a wildcard), or None if no commit matches."""
        commits = self.commits(name, label)
        return self.rows_of(name, commits) if commits else None

    def rows_of(self, name: str, commits: list[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        return self._scan(name, [commit.path for commit in commits])

    def commits(self, name: str, label: str = "") -> list[Commit]:
        """List a table's commits, oldest first, optionally filtered by label."""
        return list(filter(self._is_finished, self._attempts(name, label)))

    def last_write(self, name: str, kind: str) -> Commit | None:
        attempts = (
            attempt
            for attempt in reversed(self._attempts(name))
            if attempt.kind == kind
        )
        return next(filter(self._is_finished, attempts), None)

    def compact(self, name: str, min_commits: int = COMPACTION_THRESHOLD) -> None:
        """Rewrite a table as a single commit if its current snapshot spans at least ``min_commits`` commits.

        The compacted landing files are recorded so that files arriving later stay visible.
        """
        if len(self._current(name)) >= max(min_commits, 2):
            df = self.read(name)
            sort_cols = TABLES[name].clustered_by
            clustered_df = (
                df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
                if sort_cols
                else df.hint("rebalance")
            )
            label = f"compaction-{uuid.uuid4().hex}"
            self.note(label, sorted(_get_source_files(df, name)))
            self.replace(name, clustered_df, label)

    def superseded(self, name: str) -> list[Commit]:
        """List the commits superseded by a later 'replace', which a retention policy may delete."""
        commits = self.commits(name)
        return commits[: len(commits) - len(self._current(name))]

    def note(self, name: str, value: Any = True) -> None:
        """Persist a small JSON value, such as a completion marker for a step of a run."""
        folders.write_note(
            self.spark, f"{self.state_dir}/_notes/{name}.json", json.dumps(value)
        )

    def noted(self, name: str) -> Any:
        """Return the value persisted by `note`, or None if there is none."""
        text = folders.read_text_file(
            self.spark, f"{self.state_dir}/_notes/{name}.json"
        )
        return None if text is None else json.loads(text)

    def _first_versions(self, name: str, commits: list[Commit]) -> DataFrame:
        landing_path = self._landed(name)
        dfs = (
            [self._scan(name, [landing_path])]
            if folders.exists(self.spark, landing_path)
            else []
        )
        if not (dfs or commits) and name in LANDING_TABLES | MAINTAINED_TABLES:
            raise FileNotFoundError(
                f"{landing_path} doesn't exist; land it, or start it empty with create_tables"
            )
        if dfs and commits and commits[0].kind == "replace":
            compacted_files = self.noted(commits[0].label)
            new_files = (
                []
                if compacted_files is None
                else sorted(_get_source_files(dfs[0], name) - set(compacted_files))
            )
            dfs = [self._scan(name, [landing_path + file for file in new_files])]
        base_commits = [commit for commit in commits if commit.kind != "upsert"]
        if base_commits or not dfs:
            dfs.append(self.rows_of(name, base_commits))
        return union_all(dfs)

    def _landed(self, name: str) -> str:
        return f"{self.tables_dir}/{name}.parquet"

    def _attempts(self, name: str, label: str = "") -> list[Commit]:
        if self._state_dir is None:
            return []
        pattern = f"????????-{{append,upsert,replace}}-{label}" if label else "[0-9]*"
        return sorted(
            map(
                Commit.at,
                folders.glob(self.spark, f"{self.state_dir}/{name}/{pattern}"),
            )
        )

    def _is_finished(self, attempt: Commit) -> bool:
        is_transaction_pending = attempt.label.endswith(
            JOINT_COMMIT_SUFFIX
        ) and not self.noted(attempt.label)
        return (
            folders.exists(self.spark, f"{attempt.path}/_SUCCESS")
            and not is_transaction_pending
        )

    def _current(self, name: str) -> list[Commit]:
        """List the commits from the latest 'replace' onward, without opening older directories."""
        commits = []
        for commit in filter(self._is_finished, reversed(self._attempts(name))):
            commits.insert(0, commit)
            if commit.kind == "replace":
                break
        return commits

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        table = TABLES[name]
        if not paths:
            null_columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS {column}"
                for column, dtype in table.types.items()
            )
            return self.spark.sql(f"SELECT {null_columns} LIMIT 0")
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _write(self, name: str, kind: str, rows: DataFrame, label: str) -> DataFrame:
        if label and (existing_df := self.written(name, label)) is not None:
            return existing_df
        commit_no = 1 + max(
            (attempt.number for attempt in self._attempts(name)), default=0
        )
        path = f"{self.state_dir}/{name}/{commit_no:08d}-{kind}" + (
            f"-{label}" if label else ""
        )
        output_df = TABLES[name].conform(rows).withColumn("commit_no", lit(commit_no))
        with configured(rows.sparkSession, SMALL_ARROW_BATCH_CONF):
            output_df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(path)
        return self._scan(name, [path])


def _get_source_files(rows: DataFrame, name: str) -> set[str]:
    """Return the landing files that ``rows`` reads from, relative to the table's landing path."""
    split_paths = (
        unquote(file).rpartition(f"/{name}.parquet") for file in rows.inputFiles()
    )
    return {suffix for _, separator, suffix in split_paths if separator}
