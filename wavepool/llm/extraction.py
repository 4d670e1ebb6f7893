"""Extract the main text of web pages using per-host wrapper induction."""

import zlib
from collections.abc import Iterator
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.llm.articles import find_article_blocks, find_candidate_blocks
from wavepool.llm.blocks import map_groups, sanitize_text, with_block_columns
from wavepool.llm.markup import read_page
from wavepool.llm.wrappers import prune_rarest_nodes, from_json, generalize, to_json
from wavepool.operators.joins import Lookup
from wavepool.runtime import stored

# Approximate number of a host's pages or wrappers that a task aligns at a time.
_FAN_IN = 64
# Above this node count, a wrapper's rarest nodes are pruned. Those are then classified from their page alone.
_MAX_WRAPPER_NODES = 2000
_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, with one block per line.

    Each page's ``html`` is parsed once, in full. A host's pages are aligned into a wrapper that separates
    the template from the variable content, and each page is then matched against that wrapper.

    A page with no host, or the only page of its host, is extracted from its own markup. Null or empty HTML
    yields empty text. Ties between containers go to the first. Duplicate rows are all returned but count
    once towards the wrapper. Other columns are ignored, and empty input yields no rows.
    """
    parsed_pages = stored(parse_pages(pages), compression="zstd")

    def extract_batch(batch: pa.RecordBatch) -> dict:
        load_wrapper, texts = cache(from_json), []
        for content, shape_json, wrapper_json in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            lines, page = content.split("\n"), from_json(shape_json)
            texts.append(
                "\n".join(
                    lines[i]
                    for i in find_article_blocks(
                        page, load_wrapper(wrapper_json) if wrapper_json else page
                    )
                )
            )
        return {"text": texts}

    pages_with_wrappers = Lookup.of(infer_wrappers(parsed_pages)).join_onto(
        parsed_pages, ["host"], "left"
    )
    input_cols = [F.col(name) for name in ("content", "shape", "wrapper")]
    return with_block_columns(
        pages_with_wrappers, input_cols, extract_batch, "text string"
    ).select("page_id", "url", "text")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into its ``host``, ``content`` (one block per line) and ``shape`` (its structure as JSON).

    ``story`` is a content checksum shared by pages that differ only in boilerplate such as menus and adverts.
    """

    def parse_batch(batch: pa.RecordBatch) -> dict:
        columns = {"content": [], "shape": [], "story": []}
        for shape, blocks in map(read_page, batch["text"].to_pylist()):
            columns["content"].append("\n".join(blocks))
            columns["shape"].append(to_json(shape))
            columns["story"].append(
                zlib.crc32(
                    "\n".join(blocks[i] for i in find_candidate_blocks(shape)).encode()
                )
            )
        return columns

    host = F.nullif(
        F.lower(F.regexp_extract(F.col("url").cast("string"), _HOST_PATTERN, 1)),
        F.lit(""),
    )
    pages_with_host = pages.select("page_id", "url", host.alias("host"), "html")
    schema = "content string, shape string, story bigint"
    return with_block_columns(
        pages_with_host, [sanitize_text("html")], parse_batch, schema
    ).drop("html")


def infer_wrappers(parsed_pages: DataFrame) -> DataFrame:
    """Infer a ``wrapper`` for each ``host`` from its pages, deduplicated by the ``story`` checksum.

    Runs a tree reduction: pages are aligned in small groups, then the groups' wrappers, and so on. This spreads
    a large host over many tasks, and the fixed order makes the result independent of input partitioning.
    """

    def align_group(batches: Iterator[pa.RecordBatch]) -> dict:
        table = pa.Table.from_batches(batches)
        wrapper = reduce(generalize, map(from_json, table["wrapper"].to_pylist()))
        host, n_parts, part = (
            table[name][:1].to_pylist() for name in ("host", "n_parts", "part")
        )
        serialized = [to_json(prune_rarest_nodes(wrapper, _MAX_WRAPPER_NODES))]
        return {"host": host, "count": n_parts, "number": part, "wrapper": serialized}

    pages_with_host = parsed_pages.filter(F.col("host").isNotNull())
    page_counts = Lookup.of(pages_with_host.groupBy("host").count())
    distinct_pages = pages_with_host.groupBy(
        "host", F.col("story").alias("number")
    ).agg(F.min("shape").alias("wrapper"))
    wrappers = page_counts.join_onto(distinct_pages, ["host"])
    max_count = page_counts.table.agg(F.max("count")).first()[0] or 0
    while max_count > 1:
        max_count = -(-max_count // _FAN_IN)
        grouped = (
            wrappers.withColumn("n_parts", F.ceil(F.col("count") / _FAN_IN))
            .withColumn("part", F.col("number") % F.col("n_parts"))
            .withColumn("group", F.concat_ws("/", "host", "part"))
        )
        schema = "host string, count bigint, number bigint, wrapper string"
        wrappers = map_groups(grouped, "group", ["number"], align_group, schema)
    return wrappers.select("host", "wrapper")
