"""Readers for spreadsheet CSV files: feed seed lists and ``raw_news`` exports in the current or legacy layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, lit, struct, to_json

from newsloom.relational import first_per_key
from newsloom.sources.schemas import TABLES

POOL_TABLE = TABLES["raw_news"]
CURRENT_LAYOUT = tuple(POOL_TABLE.columns)
LEGACY_LAYOUT = tuple(
    column for column in CURRENT_LAYOUT if column != "relevance_score"
)

# RFC 4180 as spreadsheets write it: quotes are escaped by doubling, and fields keep line breaks and whitespace.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_seeds(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained feed list. The file is small, so any malformed record fails the read."""
    schema = "source_name string, rss_url string, rss_active boolean"
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )


def read_export(
    spark: SparkSession, path: str, layout: tuple[str, ...], line_sep: str = "\n"
) -> DataFrame:
    """Read an export as string columns, setting ``broken_line`` for records with the wrong number of fields.

    A header that doesn't match the layout fails the read. The line separator is set explicitly because
    auto-detection would rewrite line breaks inside fields.
    """
    schema = ", ".join(f"{column} string" for column in (*layout, "broken_line"))
    options = {
        "lineSep": line_sep,
        "enforceSchema": False,
        "columnNameOfCorruptRecord": "broken_line",
    }
    return spark.read.schema(schema).options(**CSV_OPTIONS, **options).csv(path)


def cast_to_schema(raw_df: DataFrame) -> DataFrame:
    """Cast string columns to the ``raw_news`` schema and apply its defaults.

    Invalid rows get a non-null ``reason``. ``row_hash`` identifies a row by its raw values.
    """
    input_columns = set(raw_df.columns)
    raw_exprs = {
        name: f"nullif({name}, '')" if name in input_columns else "string(NULL)"
        for name in POOL_TABLE.columns
    }
    cast_exprs = {
        name: f"try_cast({raw_exprs[name]} AS {dtype})"
        for name, dtype in POOL_TABLE.types.items()
    }
    error_checks = {"wrong_cell_count": "broken_line IS NOT NULL"}
    for name, dtype in POOL_TABLE.types.items():
        if dtype != "string":
            error_checks[f"unreadable_{name}"] = (
                f"{raw_exprs[name]} IS NOT NULL AND {cast_exprs[name]} IS NULL"
            )
    for name in ("qa_flags", "relevance_score"):
        cast_exprs[name] = (
            f"coalesce({cast_exprs[name]}, CAST({POOL_TABLE.defaults[name]} AS {POOL_TABLE.types[name]}))"
        )
    error_checks |= {
        f"missing_{name}": f"{cast_exprs[name]} IS NULL"
        for name in (*POOL_TABLE.key, *POOL_TABLE.required)
    }
    error_checks["unknown_status"] = f"status NOT IN {POOL_TABLE.allowed['status']}"

    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in error_checks.items()
    )
    return raw_df.selectExpr(
        "*", "to_json(struct(*)) AS cells", f"CASE {when_clauses} END AS reason"
    ).selectExpr(
        *(f"{expr} AS {name}" for name, expr in cast_exprs.items()),
        "sha2(cells, 256) AS row_hash",
        "reason",
        "if(reason IS NULL, NULL, cells) AS cells",
    )


def split_loadable(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `cast_to_schema` into the latest valid row per article and the rows to quarantine."""
    valid_df = df.filter("reason IS NULL")
    latest_first = [desc("updated_at"), asc("row_hash")]
    latest_keys_df = first_per_key(
        valid_df.select("news_id", "updated_at", "row_hash"), ["news_id"], latest_first
    )
    superseded_df = valid_df.join(latest_keys_df, "row_hash", "left_anti").withColumns(
        {
            "reason": lit("repeated_news_id"),
            "cells": to_json(struct(*POOL_TABLE.columns)),
        }
    )
    rejected_df = (
        df.filter("reason IS NOT NULL")
        .unionByName(superseded_df)
        .dropDuplicates(["row_hash"])
    )
    return first_per_key(valid_df, ["news_id"], latest_first), rejected_df
