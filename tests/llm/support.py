"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()

# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMN_NAMES = """identity fingerprint digest head kept key part size shard slot sort_key tie_breaker lines leak
score votes label copies removed_runs prefix_counts owner language bucket bitmap _salt a.b""".split()


def prose(seed: int, num_words: int = 60, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from a {doc_id: text} dict or (doc_id, text) pairs."""
    pairs = list(rows.items() if isinstance(rows, dict) else rows)
    return spark.createDataFrame(pairs, "doc_id long, text string").repartition(
        num_partitions
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("caller's") for name in COLLIDING_COLUMN_NAMES})


def collect_id_text_pairs(docs_df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, docs_df.select("doc_id", "text").collect()), key=repr)
