"""Extract the main text of web pages using per-host wrapper induction.

Raw pages are never grouped by host. They are first aggregated by shape, so a host with a billion
pages and a hundred shapes only sends a hundred token streams to the alignment step.
"""

import json
from dataclasses import astuple, fields
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from passagework.llm.article_slots import classify_article_slots, find_listing_slots
from passagework.llm.frames import sliced_udf, text_column
from passagework.llm.page_streams import Page, Shape, read_page
from passagework.llm.wrappers import Evidence, Node
from passagework.operators.skew import unique_column_name
from passagework.sources.scratch import Scratch, stage

_SLOT_TYPE = pa.struct(
    {"characters": pa.int64(), "link_characters": pa.int64(), "hash": pa.int64()}
)
_PAGE_STATS_TYPE = pa.struct(
    {"shape_key": pa.binary(), "shape": pa.string(), "slots": pa.list_(_SLOT_TYPE)}
)
_BLOCK_TYPE = pa.struct({"slot": pa.int32(), "text": pa.string()})
_CONTENT_TYPE = pa.struct({"shape_key": pa.binary(), "blocks": pa.list_(_BLOCK_TYPE)})
_RULES_SCHEMA = (
    "host string, shape_key binary, in_article array<boolean>, wrapper string"
)
_PARTIAL_WRAPPER_SCHEMA = "host string, part bigint, parts bigint, wrapper string"
_VERDICTS_SCHEMA = "host string, part bigint, verdicts string"
_MERGE_FAN_IN = 16


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without user info or port, or an empty string if missing."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return F.coalesce(
        F.lower(F.regexp_extract(url.cast("string"), pattern, 1)), F.lit("")
    )


def infer_wrappers(pages: DataFrame, shapes_per_wrapper: int = 256) -> DataFrame:
    """Infer article slots from ``(url, html)`` pages, returning one row per host and shape.

    ``wrapper`` holds the inferred expression and is only set on the first shape it covers. Hosts
    with more than ``shapes_per_wrapper`` shapes are hash-partitioned into several partial wrappers.
    These are then merged, so each slot is classified using statistics from all the host's pages.
    """
    page_stats = sliced_udf(_compute_page_stats, _PAGE_STATS_TYPE).asNondeterministic()(
        text_column("html")
    )
    by_page = pages.select(
        extract_host(F.col("url")).alias("host"), page_stats.alias("page")
    )
    slots = by_page.select(
        "host", "page", F.posexplode("page.slots").alias("number", "slot")
    )
    by_slot = slots.groupBy("host", "page.shape_key", "number").agg(
        F.first(F.when(F.col("number") == 0, F.col("page.shape"))).alias("shape"),
        F.count("*").alias("pages"),
        F.sum("slot.characters").alias("characters"),
        F.sum("slot.link_characters").alias("link_characters"),
        F.min("slot.hash").alias("least_hash"),
        F.max("slot.hash").alias("greatest_hash"),
    )
    evidence = F.struct(*(field.name for field in fields(Evidence))).alias("evidence")
    slot_stats = F.sort_array(F.collect_list(F.struct("number", evidence)))["evidence"]
    with Scratch(pages.sparkSession) as scratch:
        by_shape = by_slot.groupBy("host", "shape_key")
        shapes = scratch.stage(
            by_shape.agg(F.max("shape").alias("shape"), slot_stats.alias("slots"))
        )
        num_partitions = F.ceil(F.count("*") / shapes_per_wrapper).alias("parts")
        partition_counts = scratch.stage(shapes.groupBy("host").agg(num_partitions))
        partition_id = F.pmod(F.xxhash64("shape_key"), "parts")
        partitioned = shapes.join(partition_counts, "host").withColumn(
            "part", partition_id
        )
        split_hosts = _group_by_host_part(partitioned.filter(F.col("parts") > 1))
        verdicts = _compute_host_verdicts(
            split_hosts.applyInArrow(_build_partial_wrapper, _PARTIAL_WRAPPER_SCHEMA),
            scratch,
        )
        return stage(
            _group_by_host_part(partitioned)
            .cogroup(_group_by_host_part(verdicts))
            .applyInArrow(_infer_article_rules, _RULES_SCHEMA)
        )


def extract_main_text(pages: DataFrame, shapes_per_wrapper: int = 256) -> DataFrame:
    """Add a ``text`` column with the article's blocks in page order and whitespace collapsed.

    All input rows are returned, and duplicate rows get the same text. Null or empty ``html``, or a
    page without an article, produces an empty string. Malformed HTML is parsed on a best-effort
    basis. Pages without a host, such as those with a null ``url``, share a wrapper. A single-page
    host has nothing to align against, so its slots are classified by markup and text length alone.
    """
    page_col, key, rule_col = (
        unique_column_name(pages, prefix)
        for prefix in ("_page", "_template", "_in_article")
    )
    rules = infer_wrappers(pages, shapes_per_wrapper).select(
        F.struct("host", "shape_key").alias(key), F.col("in_article").alias(rule_col)
    )
    content = sliced_udf(_extract_content, _CONTENT_TYPE).asNondeterministic()(
        text_column("html")
    )
    template = F.struct(
        extract_host(F.col("url")).alias("host"), F.col(f"{page_col}.shape_key")
    )
    joined = (
        pages.withColumn(page_col, content)
        .withColumn(key, template)
        .join(rules, key, "left")
    )
    article = F.filter(
        f"{page_col}.blocks", lambda block: F.get(rule_col, block["slot"])
    )
    return joined.withColumn("text", F.array_join(article["text"], " ")).drop(
        page_col, key, rule_col
    )


def _shape_key(page: Page) -> bytes:
    return blake2b(json.dumps(page.shape).encode(), digest_size=16).digest()


def _compute_page_stats(htmls: pa.Array) -> pa.StructArray:
    def get_slot_stats(page: Page, blocks: list[int]) -> tuple[int, int, int]:
        text = "".join(page.blocks[block] for block in blocks)
        text_hash = int.from_bytes(
            blake2b(text.encode(), digest_size=8).digest(), signed=True
        )
        return len(text), sum(page.link_lengths[block] for block in blocks), text_hash

    page_stats = [
        (
            _shape_key(page),
            json.dumps(page.shape),
            [get_slot_stats(page, blocks) for blocks in page.slots],
        )
        for page in map(read_page, htmls.to_pylist())
    ]
    return pa.array(page_stats, _PAGE_STATS_TYPE)


def _extract_content(htmls: pa.Array) -> pa.StructArray:
    def get_blocks(page: Page) -> list[tuple[int, str]]:
        slot_by_block = {
            block: slot for slot, blocks in enumerate(page.slots) for block in blocks
        }
        return [(slot_by_block[block], text) for block, text in enumerate(page.blocks)]

    pages = map(read_page, htmls.to_pylist())
    return pa.array(
        [(_shape_key(page), get_blocks(page)) for page in pages], _CONTENT_TYPE
    )


def _group_by_host_part(df: DataFrame) -> GroupedData:
    return df.groupBy("host", "part")


def _compute_host_verdicts(partials: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute host-level statistics and a listing flag for each slot of each partial wrapper.

    Wrappers are merged by tree reduction until one remains per host, and its results are then
    propagated back down the tree.
    """
    partials = scratch.stage(partials)
    if partials.isEmpty():
        return partials.select("host", "part", F.col("wrapper").alias("verdicts"))
    grouped = partials.select(
        *("host", "wrapper", F.col("part").alias("member")),
        F.floor(F.col("part") / _MERGE_FAN_IN).alias("part"),
        F.ceil(F.col("parts") / _MERGE_FAN_IN).alias("parts"),
    )
    split_hosts = _group_by_host_part(grouped.filter(F.col("parts") > 1))
    parent_verdicts = _compute_host_verdicts(
        split_hosts.applyInArrow(_merge_wrappers, _PARTIAL_WRAPPER_SCHEMA), scratch
    )
    cogrouped = _group_by_host_part(grouped).cogroup(
        _group_by_host_part(parent_verdicts)
    )
    return scratch.stage(cogrouped.applyInArrow(_propagate_verdicts, _VERDICTS_SCHEMA))


def _build_partial_wrapper(shapes: pa.Table) -> pa.Table:
    return _build_wrapper_row(shapes, _align_shapes(shapes)[0])


def _merge_wrappers(partials: pa.Table) -> pa.Table:
    return _build_wrapper_row(partials, _align_wrappers(partials)[0])


def _build_wrapper_row(group: pa.Table, wrapper: Node) -> pa.Table:
    wrapper_json = pa.array([json.dumps(wrapper.to_plain())])
    return group.select(["host", "part", "parts"])[:1].append_column(
        "wrapper", wrapper_json
    )


def _align_shapes(
    shapes: pa.Table,
) -> tuple[Node, list[dict], list[tuple[Shape, list[Node]]]]:
    """Return the merged wrapper, the shape rows by descending frequency, and each shape's slots."""
    rows = sorted(
        shapes.to_pylist(), key=lambda row: (-row["slots"][0]["pages"], row["shape"])
    )
    wrapper, samples = None, []
    for row in rows:
        shape, text_nodes = json.loads(row["shape"]), []
        sample = Node.of(shape, (Evidence(**slot) for slot in row["slots"]), text_nodes)
        samples.append((shape, text_nodes))
        if wrapper:
            wrapper.absorb(sample)
        else:
            wrapper = sample
    return wrapper, rows, samples


def _align_wrappers(partials: pa.Table) -> tuple[Node, dict[int, list[Node]]]:
    """Merge partial wrappers, returning the merged wrapper and each input's original slots."""
    wrapper, slots = None, {}
    for row in partials.sort_by("member").to_pylist():
        partial = Node.from_plain(json.loads(row["wrapper"]))
        slots[row["member"]] = list(partial.texts())
        if wrapper:
            wrapper.absorb(partial)
        else:
            wrapper = partial
    return wrapper, slots


def _apply_verdicts(wrapper: Node, verdicts: pa.Table) -> set[Node]:
    """Update a wrapper's slots with host-level statistics and return its listing slots.

    ``verdicts`` is empty if the wrapper already covers the whole host.
    """
    if not len(verdicts):
        return find_listing_slots(wrapper)
    listing_slots = set()
    slot_verdicts = json.loads(verdicts["verdicts"][0].as_py())
    for node, (evidence, in_listing) in zip(
        wrapper.texts(), slot_verdicts, strict=True
    ):
        node.evidence = Evidence(*evidence)
        if in_listing:
            listing_slots.add(node)
    return listing_slots


def _propagate_verdicts(partials: pa.Table, verdicts: pa.Table) -> pa.Table:
    wrapper, slots = _align_wrappers(partials)
    listing_slots = _apply_verdicts(wrapper, verdicts)
    verdicts_json = [
        json.dumps(
            [
                (astuple(node.evidence), node in listing_slots)
                for node in map(Node.in_wrapper, text_nodes)
            ]
        )
        for text_nodes in slots.values()
    ]
    return pa.table(
        {"host": partials["host"], "part": list(slots), "verdicts": verdicts_json}
    )


def _infer_article_rules(shapes: pa.Table, verdicts: pa.Table) -> pa.Table:
    """Align one wrapper's shapes and identify the article slots of each shape."""
    wrapper, rows, samples = _align_shapes(shapes)
    listing_slots = _apply_verdicts(wrapper, verdicts)
    article_masks = [
        classify_article_slots(
            shape, [node.in_wrapper() for node in text_nodes], listing_slots
        )
        for shape, text_nodes in samples
    ]
    return pa.table(
        {
            "host": [row["host"] for row in rows],
            "shape_key": [row["shape_key"] for row in rows],
            "in_article": article_masks,
            "wrapper": [str(wrapper), *[None] * (len(rows) - 1)],
        }
    )
