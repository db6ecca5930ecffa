"""Jobs that run each operator on a full table with its production parameters.

Each job takes a SparkSession and the directory containing the tables ``documents`` (doc_id, text, lang, source,
n_chars), ``pages`` (page_id, url, html), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text),
``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, struct

from newsloom.llm.conversations import repair_conversations
from newsloom.llm.corpus import coalesce_to_empty, read_table
from newsloom.llm.decontamination import flag_contaminated
from newsloom.llm.exact_dedup import find_duplicate_groups
from newsloom.llm.extraction import extract_text, fit_extractor
from newsloom.llm.language import (
    extract_declared_language,
    fit_text_model,
    identify_languages,
)
from newsloom.llm.line_dedup import drop_repeated_runs
from newsloom.llm.packing import rebalance_pieces, pack_pieces
from newsloom.llm.quality import fit_quality_model, score_quality
from newsloom.llm.secret_scan import (
    FORMS,
    corpus_words,
    find_secrets,
    identifier_dictionary,
)
from newsloom.llm.sharding import assign_shards
from newsloom.llm.simhash import near_duplicate_groups
from newsloom.llm.token_counts import longest_prefix, total_tokens, with_prefix_counts
from newsloom.llm.tokenization import tokenize_into_pieces
from newsloom.llm.whitening import whiten
from newsloom.relational import union_all

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
NUM_SHARDS = 8
QUALITY_THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_duplicate_groups(
        spark.read.parquet(f"{tables_dir}/documents.parquet")
    ).drop("identity")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each page with an extractor trained on the crawl's own markup."""
    pages = read_table(spark, tables_dir, "pages")
    texts = extract_text(pages, fit_extractor(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document piece to a 4,096-token training sequence and a position within it."""
    pieces = tokenize_into_pieces(
        read_table(spark, tables_dir, "documents"),
        PACKING_TOKENIZER,
        SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
    )
    return pack_pieces(
        rebalance_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")),
        SEQUENCE_LENGTH,
    )


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by bytes, and checksum its text after sharding."""
    sharded = assign_shards(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), NUM_SHARDS
    )
    sharded = sharded.withColumn(
        "text_crc32", crc32(coalesce_to_empty().cast("binary"))
    )
    columns = (
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )
    return sharded.selectExpr(*columns)


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove previously seen runs of at least three lines or fifty words from each document."""
    deduplicated = drop_repeated_runs(read_table(spark, tables_dir, "documents"))
    removed_lines = "aggregate(removed_runs, 0L, (lines, run) -> lines + run.last - run.first + 1) AS removed_lines"
    return deduplicated.selectExpr("doc_id", "text", removed_lines, "removed_runs")


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of each document (using its source as a hint) and page (using its URL and markup).

    Each row has either a ``doc_id`` or a ``page_id``. The ``lang`` column is only used to train the text model.
    """
    docs, pages = (
        read_table(spark, tables_dir, name) for name in ("documents", "pages")
    )
    declared = extract_declared_language(col("html")).alias("declared")
    pages = extract_text(pages, fit_extractor(pages)).select(
        "page_id", "text", col("url").alias("source"), declared
    )
    rows = union_all([docs.select("doc_id", "text", "source"), pages])
    key = struct("doc_id", "page_id")
    predictions = identify_languages(
        rows, fit_text_model(docs), key, col("source"), col("declared")
    )
    return predictions.select(
        "key.*", "language", "confidence", "text_language", "accepted"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return flag_contaminated(
        *(read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of each document, holding out a quarter of the labels for model evaluation."""
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    scores = score_quality(docs, fit_quality_model(docs, labels.filter(~held_out)))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "passages",
        "key_passage",
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds one sequence, and where to truncate it."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "n_bytes", octet_length(coalesce_to_empty()).cast("long")
    )
    return with_prefix_counts(docs, COUNTING_TOKENIZER).select(
        "doc_id",
        "n_bytes",
        total_tokens().alias("n_tokens"),
        (total_tokens() > SEQUENCE_LENGTH).alias("over_limit"),
        longest_prefix(SEQUENCE_LENGTH).alias("fitting_chars"),
    )


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair each conversation's turn order with minimum-cost edits, and report the issues found."""
    return repair_conversations(
        spark.read.parquet(f"{tables_dir}/conversations.parquet")
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project each embedding onto all principal components of the table, scaled to unit variance."""
    whitened, _ = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return whitened


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each document's secrets as 'kind:start:end', with counts and a digest of those in known formats."""
    docs = read_table(spark, tables_dir, "documents")
    secrets = find_secrets(docs, identifier_dictionary(corpus_words(docs)))
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    known_spans = format_spans("filter(secrets, span -> span.kind != 'novel')")
    return secrets.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in FORMS
        ),
        f"sha2({known_spans}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


JOBS = (
    near_duplicates,
    exact_duplicates,
    page_texts,
    packing_plan,
    shard_plan,
    texts_without_repeats,
    corpus_languages,
    benchmark_leaks,
    quality_scores,
    token_counts,
    repaired_conversations,
    whitened_embeddings,
    secret_spans,
)
