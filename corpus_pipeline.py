"""Clean raw documents and pack them into training sequences: ``python corpus_pipeline.py --tables DIR --output DIR``.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the input tables.
Filter stages return their input rows unchanged and preserve all columns, regardless of column names.
All stages process texts of any length without truncation, sort null ids last, and return empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from newsloom.folders import repartition_if_small
from newsloom.llm.corpus import read_table, stored
from newsloom.llm.decontamination import drop_contaminated
from newsloom.llm.exact_dedup import drop_exact_duplicates
from newsloom.llm.jobs import EOS_TOKEN_ID, PACKING_TOKENIZER, SEQUENCE_LENGTH
from newsloom.llm.language import fit_text_model, filter_by_language
from newsloom.llm.packing import pack_documents
from newsloom.llm.simhash import drop_near_duplicates
from newsloom.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose detected language appears in the ``lang`` column as an ISO code or a common label.

    A document's own label does not have to match. Null and empty texts are dropped, as are texts that match no
    known language. If ``lang`` names no language, all texts containing letters are kept.
    A null source is treated as missing evidence. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(docs, fit_text_model(docs), col("source"))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null, empty and blank texts count as duplicates of each other, as do identical rows.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Documents are linked when the SimHashes of their four-word shingles are within Hamming distance 4.
    Null, empty and blank texts all have fingerprint zero. At most one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts never match. Duplicate rows each get the same result as a single copy would.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, ``sequence_id`` and ``offset`` in that sequence.

    A null or empty text yields one chunk containing only the EOS token. Duplicate rows are each packed separately.
    """
    return pack_documents(
        docs, PACKING_TOKENIZER, SEQUENCE_LENGTH, EOS_TOKEN_ID
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet on shared storage.

    An empty input table produces an empty result.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, repartition_if_small(docs), sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--tables",
        required=True,
        metavar="DIR",
        help="folder of documents and benchmark; only read",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="new folder for the packed pieces",
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(
        args.output, compression="zstd"
    )


if __name__ == "__main__":
    main()
