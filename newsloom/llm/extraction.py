"""Extract the main text of web pages by classifying their blocks with a conditional random field."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from newsloom.llm.corpus import bounded_sample, coalesce_to_empty
from newsloom.llm.crf import ChainModel
from newsloom.llm.page_blocks import BOILERPLATE_TAGS, HEADING_TAGS, PageParser
from newsloom.llm.page_layouts import SyntheticPage
from newsloom.llm.texts import chunk_spans, lengths_to_offsets

MAX_TRAINING_PAGES = 500
MAX_TRAINING_BYTES = 8 << 20
SYNTHETIC_PAGE_COUNT = 900
LABELLED_PAGE_SCHEMA = pa.schema(
    {"html": pa.string(), "main_blocks": pa.list_(pa.string())}
)
CHAIN_SCHEMA = pa.schema(
    {
        "order": pa.int64(),
        "names": pa.list_(pa.string()),
        **dict.fromkeys(
            ("features", "feature_counts", "edges", "labels"), pa.list_(pa.int32())
        ),
    }
)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Label pages that have exactly one ``article`` element, returning ``html`` and the texts of its ``main_blocks``.

    The main blocks are those inside the article, excluding link lists and HTML boilerplate elements. Classes and ids
    are not interpreted, so a page whose article contains any is skipped as ambiguous.
    """

    def label_page(html: str) -> Iterator[dict]:
        page = PageParser(html)
        articles = [element for element in page.elements if element.tag == "article"]
        if len(articles) == 1 and not articles[0].holds_names:
            (article,) = articles
            main_blocks = [
                text
                for text, element, link_chars, _ in page.blocks[
                    article.first : article.stop
                ]
                if not (element.ancestry - article.ancestry) & BOILERPLATE_TAGS
                and (element.tag in HEADING_TAGS or "header" not in element.ancestry)
                and (link_chars < len(text) or element.tag != "li")
            ]
            yield {"html": html, "main_blocks": main_blocks}

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row for html in batch["html"].to_pylist() for row in label_page(html)
            ]
            yield pa.RecordBatch.from_pylist(rows, LABELLED_PAGE_SCHEMA)

    return pages.select(coalesce_to_empty("html")).mapInArrow(
        label_batches, from_arrow_schema(LABELLED_PAGE_SCHEMA)
    )


def generate_synthetic_pages(spark: SparkSession, num_pages: int) -> DataFrame:
    """Generate labelled pages with random layouts. The output is deterministic."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = map(SyntheticPage, batch["id"].to_pylist())
            rows = [
                {"html": page.html, "main_blocks": page.main_blocks} for page in pages
            ]
            yield pa.RecordBatch.from_pylist(rows, LABELLED_PAGE_SCHEMA)

    return spark.range(num_pages).mapInArrow(
        generate_batches, from_arrow_schema(LABELLED_PAGE_SCHEMA)
    )


def fit_extractor(
    pages: DataFrame,
    label_col: str | None = None,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_BYTES,
    num_synthetic: int = SYNTHETIC_PAGE_COUNT,
) -> ChainModel:
    """Train on a sample limited by ``max_pages`` and ``max_bytes``, plus ``num_synthetic`` synthetic pages.

    ``label_col`` names a column of manual labels holding the texts of each page's main blocks. Rows with a
    null label are skipped. If no column is given, labels are derived from each page's markup.
    """
    eligible_pages = pages.where(col(label_col).isNotNull()) if label_col else pages
    columns = [
        coalesce_to_empty("html"),
        *([col(label_col).alias("main_blocks")] if label_col else []),
    ]
    sample = bounded_sample(
        eligible_pages.select(columns), max_pages, octet_length("html"), max_bytes
    )
    examples = (sample if label_col else label_by_markup(sample)).union(
        generate_synthetic_pages(pages.sparkSession, num_synthetic)
    )
    chains = _build_training_chains(examples).toArrow().sort_by("order")

    def flatten(column: str) -> tuple[pa.Array, np.ndarray]:
        lists = chains[column].combine_chunks()
        return lists.flatten(), lists.value_lengths().to_numpy()

    (names, name_counts), (feature_ids, features_per_page), (labels, chain_lengths) = (
        map(flatten, ("names", "features", "labels"))
    )
    names = names.dictionary_encode()
    return ChainModel.fit(
        names.dictionary.to_pylist(),
        names.indices.to_numpy()[
            feature_ids.to_numpy()
            + lengths_to_offsets(name_counts)[:-1].repeat(features_per_page)
        ],
        lengths_to_offsets(flatten("feature_counts")[0].to_numpy()),
        flatten("edges")[0].to_numpy(),
        labels.to_numpy(),
        lengths_to_offsets(chain_lengths),
    )


def _build_training_chains(examples: DataFrame) -> DataFrame:
    """Convert each labelled page to a CRF chain, encoding block features as indices into the page's ``names``."""

    def build_chain(order: int, html: str, main_blocks: list[str]) -> dict:
        page = PageParser(html)
        main_texts = set(main_blocks)
        features = [sorted(names) for names in page.features()]
        vocabulary = {
            name: index for index, name in enumerate(sorted(set().union(*features)))
        }
        return {
            "order": order,
            "names": list(vocabulary),
            "features": [vocabulary[name] for names in features for name in names],
            "feature_counts": list(map(len, features)),
            "edges": page.kinships(),
            "labels": [int(block.text in main_texts) for block in page.blocks],
        }

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [build_chain(**row) for row in batch.to_pylist()], CHAIN_SCHEMA
            )

    return examples.withColumn("order", xxhash64(*examples.columns)).mapInArrow(
        featurize_batches, from_arrow_schema(CHAIN_SCHEMA)
    )


def predict_main_text(model: ChainModel) -> Column:
    """Return the main text of the ``html`` column: the blocks selected by Viterbi decoding, joined by single spaces."""

    def extract_page(html: str) -> str:
        page = PageParser(html)
        return page.text(model.decode(page.features(), page.kinships()))

    @arrow_udf("string")
    def extract_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for span in chunk_spans(pages):
                yield pa.array(map(extract_page, pages[span].to_pylist()), pa.string())

    return extract_udf(coalesce_to_empty("html"))


def extract_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Add each page's main ``text``, with character references decoded and whitespace collapsed.

    The text is empty if the HTML is null, empty or entirely boilerplate. Malformed markup is parsed on a
    best-effort basis. Rows are processed independently, without a shuffle.
    """
    return pages.withColumn("text", predict_main_text(model))
