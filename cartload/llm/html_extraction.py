"""Extract articles from web pages using a wrapper inferred from all pages of each host.

Each task first pre-aggregates pages by host and shape. The partial wrappers are then aligned in a
tree reduction, so a host's pages are never collected in a single task and its wrapper does not
depend on the input partitioning.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, pmod

from cartload.llm.article_slots import extract_main_text
from cartload.llm.batches import (
    iter_batch_slices,
    repartition_small_input,
    text_or_empty,
)
from cartload.llm.html_tokens import tokenize_html
from cartload.llm.url_filter import extract_host
from cartload.llm.wrappers import (
    Term,
    from_json,
    generalise,
    build_page_expression,
    to_json,
)
from cartload.operators.joins import balanced_join
from cartload.sources.scratch import materialize

# Maximum number of partial wrappers per host after each merge level.
MERGE_LEVELS = (4096, 64, 1)
MAX_BUFFERED_WRAPPER_CHARS = 1 << 20
WRAPPER_CACHE_SIZE = 64
ROWS_PER_BATCH = 200

_PARTIAL_DDL = "host string, part long, wrapper string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one JSON-serialized `wrapper` for each `host` in the pages' `url` column."""
    partial_wrappers = (
        _select_host_and_html(pages)
        .filter("host <> ''")
        .mapInArrow(_build_partial_wrappers, _PARTIAL_DDL)
    )
    for num_groups in MERGE_LEVELS:
        partial_wrappers = (
            partial_wrappers.withColumn("group", pmod("part", num_groups))
            .repartition("host", "group")
            .sortWithinPartitions("host", "group", "part")
            .mapInArrow(_merge_partial_wrappers, _PARTIAL_DDL)
        )
    return partial_wrappers.drop("part")


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of each row's full `html`, keeping duplicates.

    `wrappers` may come from an earlier crawl; by default they are inferred from `pages`. If a page
    does not match its wrapper, the wrapper is generalised for that page only. A page with no known
    host is processed on its own. Null HTML, or HTML without an article, produces an empty text.
    """
    if wrappers is None:
        wrappers = materialize(infer_wrappers(pages), "wrappers")

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_wrapper = lru_cache(WRAPPER_CACHE_SIZE)(from_json)
        for batch in iter_batch_slices(batches, "html"):
            texts = [
                extract_main_text(html, wrapper and parse_wrapper(wrapper))
                for html, wrapper in _iter_rows(batch, "html", "wrapper")
            ]
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
            )

    joined = balanced_join(
        _select_host_and_html(pages, "page_id", "url"), wrappers, "host", "left"
    )
    return joined.mapInArrow(
        extract_texts, pages.select("page_id", "url").schema.add("text", "string")
    )


def _select_host_and_html(pages: DataFrame, *extra_columns: str) -> DataFrame:
    host = make_valid_utf8(extract_host("url")).alias("host")
    return repartition_small_input(
        pages.select(*extra_columns, host, text_or_empty("html").alias("html"))
    )


def _build_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partials, buffered_chars = {}, 0
    for batch in iter_batch_slices(batches, "html"):
        for host, html in _iter_rows(batch, "host", "html"):
            page, _ = build_page_expression(tokenize_html(html), with_blocks=False)
            shape = page.shape()
            key = host, xxhash.xxh64_intdigest(shape.encode()) >> 1
            buffered_chars += 0 if key in partials else len(host) + len(shape)
            partials[key] = generalise(partials[key], page) if key in partials else page
        if buffered_chars > MAX_BUFFERED_WRAPPER_CHARS:
            yield from _to_record_batches(partials.items())
            partials, buffered_chars = {}, 0
    yield from _to_record_batches(partials.items())


def _merge_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_group(group: Iterable[tuple]) -> Term:
        parts = (rows for _, rows in groupby(group, itemgetter(2)))
        partials = (
            reduce(generalise, (from_json(row[3]) for row in rows)) for rows in parts
        )
        return reduce(generalise, partials)

    rows = (
        row
        for batch in batches
        for row in _iter_rows(batch, "host", "group", "part", "wrapper")
    )
    return _to_record_batches(
        (key, merge_group(group)) for key, group in groupby(rows, itemgetter(0, 1))
    )


def _to_record_batches(
    wrappers: Iterable[tuple[tuple[str, int], Term]],
) -> Iterator[pa.RecordBatch]:
    rows = (
        {"host": host, "part": part, "wrapper": to_json(term)}
        for (host, part), term in wrappers
    )
    return (
        pa.RecordBatch.from_pylist(chunk) for chunk in batched(rows, ROWS_PER_BATCH)
    )


def _iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in columns))
