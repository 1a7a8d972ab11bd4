"""Main text extraction from web pages, using a recurrent network to label each block.

Based on Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model"
(2020). A bidirectional LSTM reads a page's leaf blocks, encoded as tag paths and hashed words, so
each block is classified in the context of the whole page. Extraction is one pass with no shuffle.
"""

from collections.abc import Iterator
from itertools import accumulate, compress
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from viewtrail.llm import lstm
from viewtrail.llm.common import bounded_sample, batch_by_size, with_fields
from viewtrail.llm.page_blocks import Page, parse_page
from viewtrail.llm.page_examples import training_examples
from viewtrail.llm.page_features import NAME_BUCKETS, block_vectors

BATCH_BLOCKS = 4_000


def fit_labeller(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 250_000,
    max_blocks: int = 50_000,
    layouts: int = 1_500,
    width: int = 24,
    epochs: int = 8,
    seed: int = 0,
) -> lstm.Weights:
    """Train on a seeded sample of `html`, labelled from its markup, and on random `layouts`.

    The sample contains only whole pages: at most `max_pages`, each up to `max_page_bytes`, with at
    most `max_blocks` labelled blocks in total. It may be empty.
    """
    eligible_pages = pages.select("html").filter(octet_length("html") <= max_page_bytes)
    sample = [
        parse_page(row.html)
        for row in bounded_sample(eligible_pages, max_pages, seed).collect()
    ]
    within_limit = (
        total <= max_blocks for total in accumulate(len(page.blocks) for page in sample)
    )
    examples = list(
        training_examples(list(compress(sample, within_limit)), layouts, Random(seed))
    )
    return lstm.train(examples, NAME_BUCKETS, width, epochs, seed)


def extract_text(pages: DataFrame, labeller: lstm.Weights) -> DataFrame:
    """Add `text`: the main content blocks of the full `html`, joined by two newlines.

    Character references are decoded, and whitespace within a block, including `<br>`, collapses to
    one space. Also adds `n_blocks` and `n_main_blocks`. A page that is null or has no blocks yields
    empty text. Rows are processed independently. Other columns are preserved unless an output
    column has the same name.
    """
    result_type = pa.struct(
        [("text", pa.string()), ("n_blocks", pa.int64()), ("n_main_blocks", pa.int64())]
    )

    @arrow_udf("text string, n_blocks bigint, n_main_blocks bigint")
    def extract(htmls: pa.Array) -> pa.Array:
        parsed = (parse_page(html.as_py()) for html in htmls)
        batches = batch_by_size(parsed, BATCH_BLOCKS, lambda page: len(page.blocks) + 1)
        return pa.array(
            [
                result
                for batch in batches
                for result in _extract_main_text(batch, labeller)
            ],
            result_type,
        )

    return with_fields(pages, extract("html"))


def _extract_main_text(
    pages: list[Page], labeller: lstm.Weights
) -> Iterator[tuple[str, int, int]]:
    for page, logits in zip(
        pages, lstm.log_odds(labeller, [block_vectors(page) for page in pages])
    ):
        main_texts = [block.text for block in compress(page.blocks, logits > 0)]
        yield "\n\n".join(main_texts), len(page.blocks), len(main_texts)
