"""Extract articles from web pages by inferring each site's template (based on Arasu and Garcia-Molina, 2003).

A token is a start tag, end tag or text block at a given path. Its *occurrence vector* holds its count in each page of
the site. Tokens generated by the same template fragment have equal vectors, so they form an *equivalence class*. The
template consists of the classes that are consistently ordered and properly nested in every page. The remaining content
forms the slots, and the article is the part of the template that contains most of the site's slot text.

Duplicate pages share the weight of a single page; otherwise their article would be mistaken for template text. Pages
are scanned three times in place. Only aggregates per token and per content hash are shuffled, so sites can be any size.
"""

from collections import Counter
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taskloom.functions.columns import alias_columns
from taskloom.llm.batches import Batches, slice_batches
from taskloom.llm.frames import sanitize_text
from taskloom.llm.html_outline import PageOutline
from taskloom.llm.page_slots import (
    MIN_SLOT_SHARE,
    ContentSlots,
    get_class_token_orders,
    build_class_hierarchy,
)
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.sources.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)"
_PAGE_CLASS = -1
_EVIDENCE_SCHEMA = (
    "host STRING, content BIGINT, evidence ARRAY<STRUCT<"
    "class_id: INT, parent_id: INT, position: INT, token: BIGINT, slot_chars: BIGINT, fixed_chars: BIGINT>>"
)


def _with_hosts(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    host = F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))
    return pages.select(
        *alias_columns(
            page_id=F.col("page_id").cast("long"),
            url=url,
            host=host,
            html=sanitize_text("html"),
        )
    )


def _map_pages(
    pages: DataFrame,
    map_fn: Callable[[dict, PageOutline], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``map_fn`` to each page's row and parsed outline, and flatten the resulting rows."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            if output_rows := [
                result
                for row in batch.to_pylist()
                for result in map_fn(row, PageOutline(row["html"]))
            ]:
                yield pa.record_batch(list(map(list, zip(*output_rows))), schema)

    return pages.mapInArrow(map_batches, schema_ddl)


def _count_tokens(pages: DataFrame) -> DataFrame:
    """Return each page's ``content`` hash and token ``counts``."""

    def count_page_tokens(row: dict, page: PageOutline) -> Iterable[tuple]:
        return [
            (
                row["host"],
                row["page"],
                ContentSlots(page, ()).content_hash,
                list(Counter(page.tokens).items()),
            )
        ]

    keyed_pages = pages.select(
        "host", F.xxhash64("page_id", "url", "html").alias("page"), "html"
    )
    return materialize(
        _map_pages(
            keyed_pages,
            count_page_tokens,
            "host STRING, page BIGINT, content BIGINT, counts MAP<BIGINT, INT>",
        )
    )


def _sum_deduplicated(col_name: str) -> Column:
    """Sum a character count over pages, with each group of duplicate pages contributing its mean."""
    return F.round(F.sum(F.col(col_name) / F.coalesce("copies", F.lit(1)))).cast("long")


def _find_equivalence_classes(
    token_counts: DataFrame, min_pages: int, min_share: float
) -> SkewedJoinLookup:
    """Return each host's ``classes`` of frequent tokens that include markup, sorted by descending page count.

    A host's frequent token count is at most ``1 / min_share`` times its average number of tokens per page.
    """
    occurrences = token_counts.select(
        "host", "page", "copies", F.explode("counts").alias("token", "count")
    )
    # Fingerprint the occurrence vector as a sum of hashes, which allows partial aggregation before the shuffle.
    vector_hash = F.sum(F.xxhash64("page", "count").cast("decimal(20, 0)"))
    distinct_pages = F.count_if(F.isnull("copies")) + F.round(
        F.coalesce(F.sum(1 / F.col("copies")), F.lit(0)), 4
    )
    tokens = occurrences.groupBy("host", "token").agg(
        *alias_columns(vector=vector_hash, pages=distinct_pages)
    )

    hosts = (
        token_counts.groupBy("host")
        .agg(distinct_pages.alias("host_pages"))
        .where(F.col("host_pages") >= min_pages)
    )
    frequent_tokens = SkewedJoinLookup(hosts, ["host"]).attach_to(
        tokens.where(F.col("pages") >= min_pages)
    )
    frequent_tokens = frequent_tokens.where(
        F.col("pages") >= min_share * F.col("host_pages")
    )
    class_aggs = alias_columns(
        pages=F.max("pages"), tokens=F.sort_array(F.collect_list("token"))
    )
    classes = frequent_tokens.groupBy("host", "vector").agg(*class_aggs)
    has_markup = F.col("tokens")[0] < 0
    ranked_classes = F.sort_array(
        F.collect_list(F.struct("pages", F.size("tokens"), "tokens")), asc=False
    )["tokens"]
    return SkewedJoinLookup(
        classes.where(has_markup).groupBy("host").agg(ranked_classes.alias("classes")),
        ["host"],
    )


def _collect_class_evidence(row: dict, page: PageOutline) -> Iterable[tuple]:
    """Collect a page's token positions and character counts per class. Unordered or misnested classes get null positions."""
    class_by_token = {
        token: class_id
        for class_id, tokens in enumerate(row["classes"])
        for token in tokens
    }
    orders = get_class_token_orders(page.tokens, class_by_token)
    parents = build_class_hierarchy(page.tokens, orders)
    slots = ContentSlots(page, class_by_token)
    chars_by_token = Counter()
    for element, count in slots.characters.items():
        chars_by_token[element.token] += count
    evidence = [
        (
            _PAGE_CLASS,
            None,
            0,
            page.root.token,
            chars_by_token[page.root.token],
            slots.fixed_characters,
        )
    ]
    for class_id, order in orders.items():
        if class_id in parents:
            evidence += [
                (class_id, parents[class_id], i, token, chars_by_token[token], 0)
                for i, token in enumerate(order)
            ]
        else:
            evidence.append((class_id, None, None, None, 0, 0))
    return [(row["host"], slots.content_hash, evidence)]


def _infer_host_templates(
    pages: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    pages = pages.where(F.isnotnull("host"))
    token_counts = _count_tokens(pages)
    content_counts = token_counts.groupBy("host", "content").agg(
        F.count("*").alias("copies")
    )
    duplicates = SkewedJoinLookup(
        content_counts.where("copies > 1"), ["host", "content"]
    )
    candidate_classes = _find_equivalence_classes(
        duplicates.attach_to(token_counts, "left"), min_pages, min_share
    )
    page_evidence = _map_pages(
        candidate_classes.attach_to(pages.select("host", "html")),
        _collect_class_evidence,
        _EVIDENCE_SCHEMA,
    )
    evidence = duplicates.attach_to(materialize(page_evidence), "left").select(
        "host", "copies", F.inline("evidence")
    )
    tokens = evidence.groupBy("host", "class_id", "token").agg(
        *alias_columns(
            position=F.when(F.min("position") == F.max("position"), F.min("position")),
            parent_id=F.min("parent_id"),
            slot_chars=_sum_deduplicated("slot_chars"),
            fixed_chars=_sum_deduplicated("fixed_chars"),
        )
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("position", "token", "slot_chars"))
    )
    has_slots = F.sum("slot_chars") >= MIN_SLOT_SHARE * F.sum("fixed_chars")
    classes = tokens.groupBy("host", "class_id").agg(
        *alias_columns(
            parent_id=F.min("parent_id"),
            tokens=sorted_tokens["token"],
            slot_chars=sorted_tokens["slot_chars"],
            is_valid=F.count("position") == F.count("*"),
            has_slots=has_slots,
        )
    )
    template = F.sort_array(
        F.collect_list(F.struct("class_id", "parent_id", "tokens", "slot_chars"))
    )
    hosts = (
        classes.where("is_valid")
        .groupBy("host")
        .agg(*alias_columns(template=template, has_slots=F.bool_and("has_slots")))
    )
    return hosts.where("has_slots").drop("has_slots")


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.05
) -> DataFrame:
    """Infer a ``template`` per ``host``: the valid classes on at least ``min_pages`` and ``min_share`` of its pages.

    Each class has a ``class_id``, the ``parent_id`` of its enclosing class, its ordered ``tokens``, and the
    ``slot_chars`` under each start tag, summed over all pages. Class -1 represents the whole page. A host whose pages
    are nearly identical has no template. Pages that differ only in boilerplate, headers and links always count once.
    """
    return _infer_host_templates(_with_hosts(pages), min_pages, min_share)


def extract_articles(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.05
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each input row of ``page_id``, ``url`` and ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by a
    blank line. Template text is dropped, as are slots outside the article and those marked up as menus, ads, comments
    and the like. If the URL is null or has no host, or the host has no template, extraction falls back to the page's
    own markup and text. Null or empty HTML produces empty text, and HTML is never truncated. Duplicate pages each get
    an output row but count once towards the template. Other columns are ignored. Empty input returns no rows.
    """

    def extract_article(row: dict, page: PageOutline) -> Iterable[tuple]:
        template = dict(zip(row["tokens"] or (), row["slot_chars"] or ()))
        return [
            (
                row["page_id"],
                row["url"],
                "\n\n".join(ContentSlots(page, template).article(template)),
            )
        ]

    pages = _with_hosts(pages)
    flattened_cols = (
        F.flatten(f"template.{name}").alias(name) for name in ("tokens", "slot_chars")
    )
    templates = SkewedJoinLookup(
        _infer_host_templates(pages, min_pages, min_share).select(
            "host", *flattened_cols
        ),
        ["host"],
    )
    return _map_pages(
        templates.attach_to(pages, "left"),
        extract_article,
        "page_id BIGINT, url STRING, text STRING",
    )
