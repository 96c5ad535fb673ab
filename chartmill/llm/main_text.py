"""Main text extraction from web pages by wrapper induction.

One wrapper is induced per host, plus one for each group of its pages with a separate template, such as a layout
or a language. Every page in a group is aligned with the group's exemplar, its most common DOM tree. Text that
appears in the same slot on nearly all pages belongs to the template. Text that varies is content, unless the
markup identifies it as boilerplate, since ads, menus and user comments also vary.

Only tree shapes and text hashes are shuffled to learn the wrappers, and no host is collected into a single task.
"""

import json
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chartmill.llm.columns import (
    given,
    restore_input_columns,
    prefix_input_columns,
    encode_utf8,
    expand_struct,
)
from chartmill.llm.page_trees import Block, Region, parse_page
from chartmill.llm.steps import Materializer, stored_steps
from chartmill.llm.tree_matching import align
from chartmill.llm.urls import extract_host
from chartmill.llm.workers import row_udf
from chartmill.operators.frames import union_by_name
from chartmill.operators.skew import LookupTable, salted_join

_OUTLINE_SCHEMA = "shape string, texts array<struct<slot int, place long, digest long, in_article boolean, prose int>>"
_GROUP_KEYS = ["host", "anchor"]


def induce_wrappers(
    pages: DataFrame, min_share: float = 0.8, min_pages: int = 3
) -> LookupTable:
    """Learn the `wrappers` (`anchor`, `exemplar`, `constants`) of each `host` with at least `min_pages` pages.

    A wrapper applies to pages containing its anchor text, or to all pages if it has no anchor. A text (slot, digest)
    is constant if it fills its slot on `min_share` of the group's pages and on at least `min_pages` (doubled inside
    article markup). Pages with identical content are deduplicated, and pages with no host or no text are ignored.

    Two kinds of group share content rather than a template and get no wrapper: near-duplicates, whose group-specific
    constants exceed `min_share` of their prose, and pages that only share one field value, such as a category.
    """
    with stored_steps(pages) as store:
        host_pages = pages.select(extract_host("url").alias("host"), "html").filter(
            F.col("host") != ""
        )
        outlines = expand_struct(
            host_pages, row_udf(_build_outline, _OUTLINE_SCHEMA)(encode_utf8("html"))
        ).drop("html")
        outlines = outlines.filter(F.size("texts") > 0).distinct()
        outlines = store(outlines.withColumn("page", F.monotonically_increasing_id()))
        repeats = _find_partial_repeats(outlines, min_share, min_pages)
        members = outlines.withColumns(
            {"anchor": F.lit(None).cast("long"), "owns_place": F.lit(False)}
        )
        if not repeats.rows.isEmpty():
            members = union_by_name(
                [
                    members,
                    store(
                        outlines.join(
                            _find_anchors(outlines, repeats, min_share, store), "page"
                        )
                    ),
                ]
            )
        shape_counts = members.groupBy(*_GROUP_KEYS, "shape").count()
        exemplar = F.max_by("shape", F.struct("count", "shape")).alias("exemplar")
        groups = shape_counts.groupBy(*_GROUP_KEYS).agg(
            exemplar, F.sum("count").alias("pages")
        )
        groups = LookupTable(groups.filter(F.col("pages") >= min_pages), _GROUP_KEYS)

        slot_mapping = row_udf(align, "array<int>")("shape", "exemplar").alias(
            "matched"
        )
        aligned_texts = F.transform(
            "texts", lambda text: text.withField("slot", F.get("matched", text.slot))
        )
        texts = expand_struct(groups.join(members), F.struct(slot_mapping))
        texts = texts.select(
            *_GROUP_KEYS, "owns_place", "pages", F.inline(aligned_texts)
        )
        min_count = F.greatest(
            min_share * F.col("pages"),
            F.when(F.col("in_article"), 2 * min_pages).otherwise(min_pages),
        )
        counts = texts.groupBy(
            *_GROUP_KEYS, "owns_place", "slot", "digest", min_count.alias("needed")
        )
        counts = repeats.join(
            counts.agg(F.count("*").alias("count"), F.sum("prose").alias("prose")),
            "left",
        )
        wrappers = F.collect_list(F.struct("anchor", "exemplar", "constants")).alias(
            "wrappers"
        )
        return LookupTable(
            groups.join(_infer_templates(counts, min_share))
            .groupBy("host")
            .agg(wrappers),
            ["host"],
        )


def extract_main_text(
    pages: DataFrame, wrappers: LookupTable | None = None
) -> DataFrame:
    """Add the main `text` and its length `n_chars` to each page (`url`, `html`).

    The text consists of the content blocks in page order, one per line, with character references decoded and
    whitespace collapsed. `wrappers` are induced from the input unless provided. Pages with a null URL or no wrapper
    for their host fall back to markup heuristics. Null or empty HTML yields empty text; malformed HTML is parsed
    best-effort, and nothing is truncated. Duplicate rows are preserved. Empty input returns no rows.
    """
    with_wrappers = (wrappers or induce_wrappers(pages)).join(
        prefix_input_columns(pages, host=extract_host("url")), "left"
    )
    text = row_udf(_extract_page_text, "string")(encode_utf8(given("html")), "wrappers")
    return restore_input_columns(
        expand_struct(with_wrappers, F.struct(text.alias("text"))),
        "text",
        n_chars=F.length("text").cast("long"),
    )


def _find_partial_repeats(
    outlines: DataFrame, min_share: float, min_pages: int
) -> LookupTable:
    """Return the page count (`holders`) of each text that repeats, but on too few pages to be a host-wide constant."""
    page_digests = outlines.select(
        "host", F.explode(F.array_distinct("texts.digest")).alias("digest")
    )
    repeats = (
        page_digests.groupBy("host", "digest")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") >= min_pages)
    )
    repeats = salted_join(
        repeats, outlines.groupBy("host").count(), ["host"], sized_by=outlines
    )
    return LookupTable(
        repeats.filter(F.col("holders") < min_share * F.col("count")).drop("count"),
        ["host", "digest"],
    )


def _find_anchors(
    outlines: DataFrame, repeats: LookupTable, min_share: float, store: Materializer
) -> DataFrame:
    """Find texts that may distinguish each `page`'s template from others on the same host.

    An `anchor` is a page's most frequent repeated text at a DOM path, outside articles, that nearly always holds a
    repeated text when populated. `owns_place` is true if nearly every page with text at that path has the anchor.
    """
    texts = outlines.select("host", "page", F.inline("texts")).filter(
        ~F.col("in_article")
    )
    most_frequent = F.max(F.struct("holders", F.col("digest").alias("anchor"))).alias(
        "commonest"
    )
    candidates = (
        repeats.join(texts, "left").groupBy("host", "page", "place").agg(most_frequent)
    )
    candidates = store(candidates.select("host", "page", "place", "commonest.*"))
    path_stats = candidates.groupBy("host", "place").agg(
        F.count("*").alias("filled"), F.count("holders").alias("repeated")
    )
    path_stats = path_stats.filter(F.col("repeated") >= min_share * F.col("filled"))
    anchors = salted_join(
        candidates.filter(F.col("holders").isNotNull()), path_stats, ["host", "place"]
    )
    return anchors.select(
        "page",
        "anchor",
        (F.col("holders") >= min_share * F.col("filled")).alias("owns_place"),
    )


def _infer_templates(counts: DataFrame, min_share: float) -> DataFrame:
    """Return the `constants` of each host and each group with a template. Group-specific constants are those rare elsewhere."""
    is_host = F.col("anchor").isNull()
    count = F.col("count")
    is_constant = F.col("slot").isNotNull() & (count >= F.col("needed"))
    is_group_specific = is_constant & (count >= min_share * F.col("holders"))
    groups = counts.groupBy(*_GROUP_KEYS, "owns_place").agg(
        F.collect_list(F.when(is_constant, F.array("slot", "digest"))).alias(
            "constants"
        ),
        F.count_if(is_group_specific).alias("own_texts"),
        F.sum(F.when(is_group_specific, F.col("prose")).otherwise(0)).alias("own"),
        F.sum(F.when(is_constant, 0).otherwise(F.col("prose"))).alias("varying"),
    )
    is_near_duplicate_group = F.col("own") > min_share * (
        F.col("own") + F.col("varying")
    )
    is_field_value_group = F.col("own_texts") < F.when(
        F.col("owns_place"), 1
    ).otherwise(2)
    return groups.filter(
        is_host | ~(is_near_duplicate_group | is_field_value_group)
    ).select(*_GROUP_KEYS, "constants")


def _parse_html(html: bytes) -> tuple[str, list[Block]]:
    return parse_page(html.decode(errors="replace"))


def _select_blocks_by_markup(blocks: list[Block]) -> list[Block]:
    """Select the main text blocks from markup alone, as a fallback for pages without a wrapper."""
    if article := [block for block in blocks if block.region == Region.ARTICLE]:
        return article
    prose = [block for block in blocks if not block.mostly_links]
    main = [
        block
        for block in prose
        if block.region == Region.MAIN or block.node.label.startswith("h1")
    ]
    has_main_region = any(block.region == Region.MAIN for block in main)
    return (
        main
        if has_main_region and 4 * _total_text_length(main) >= _total_text_length(prose)
        else prose
    )


def _total_text_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


@lru_cache(maxsize=256)
def _hash_slot_paths(shape: str) -> list[int]:
    """Hash the label path from the root to each slot. Slots that can be aligned have the same path hash."""

    def walk(tree: list, parent_hash: int) -> Iterator[int]:
        path_hash = xxh3_64_intdigest(tree[0].encode(), parent_hash) >> 1
        yield path_hash
        for child in tree[1:]:
            yield from walk(child, path_hash)

    return list(walk(json.loads(shape), 0))


def _hash_block(block: Block, path_hashes: list[int]) -> int:
    return xxh3_64_intdigest(block.text.encode(), path_hashes[block.node.slot]) >> 1


def _build_outline(html: bytes) -> tuple[str, list[tuple[int, int, int, bool, int]]]:
    shape, blocks = _parse_html(html)
    path_hashes = _hash_slot_paths(shape)
    blocks_by_key = {
        (
            block.node.slot,
            path_hashes[block.node.slot],
            _hash_block(block, path_hashes),
            block.region == Region.ARTICLE,
        ): block
        for block in blocks
    }
    return shape, sorted(
        (*key, 0 if block.mostly_links else len(block.text))
        for key, block in blocks_by_key.items()
    )


def _extract_page_text(html: bytes, wrappers: list[dict] | None) -> str:
    shape, blocks = _parse_html(html)
    content = (
        _select_content_blocks(blocks, _filter_variable_blocks(shape, blocks, wrappers))
        if wrappers
        else _select_blocks_by_markup(blocks)
    )
    return "\n".join(block.text for block in content)


def _filter_variable_blocks(
    shape: str, blocks: list[Block], wrappers: list[dict]
) -> list[Block]:
    """Return the blocks that are not constant in any wrapper that applies to the page."""
    path_hashes = _hash_slot_paths(shape)
    hashed_blocks = [(block, _hash_block(block, path_hashes)) for block in blocks]
    anchors = {None, *(digest for _, digest in hashed_blocks)}
    for wrapper in wrappers:
        if wrapper["constants"] and wrapper["anchor"] in anchors:
            slot_mapping, constants = align(shape, wrapper["exemplar"]), set(
                map(tuple, wrapper["constants"])
            )
            hashed_blocks = [
                (block, digest)
                for block, digest in hashed_blocks
                if (slot_mapping[block.node.slot], digest) not in constants
            ]
    return [block for block, _ in hashed_blocks]


def _select_content_blocks(
    blocks: list[Block], variable_blocks: list[Block]
) -> list[Block]:
    """Return the variable blocks, plus any article that is constant only because it appears under many URLs."""
    markup_blocks = _select_blocks_by_markup(blocks)
    selected_ids = set(map(id, variable_blocks))
    constants = [block for block in markup_blocks if id(block) not in selected_ids]
    if _total_text_length(constants) > _total_text_length(variable_blocks) and (
        constants[0].region == Region.ARTICLE or len(constants) == len(markup_blocks)
    ):
        selected_ids.update(map(id, constants))
    return [block for block in blocks if id(block) in selected_ids]
