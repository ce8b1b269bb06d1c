"""Main-text extraction by inferring each host's page template from token equivalence classes.

Tokens generated by the same part of a template occur equally often on each page, so they share an
occurrence vector (Arasu and Garcia-Molina, SIGMOD 2003). An equivalence class is valid if its tokens
always appear in the same order, are delimited by its own tags, and are nested in the same parent
class. The valid classes form the template, and the remaining text fills its slots. The slot with the
largest share of the host's prose is the article.

Occurrence vectors and validity are aggregated across pages, so a host's pages never need to be
collected into a single task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Container, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from keyfold.llm.corpus import checkpoint_and_cleanup, text_or_empty
from keyfold.llm.markup import (
    ARTICLE,
    BOX,
    CLOSE,
    FLOW,
    FURNITURE,
    HEADING,
    HEADLINE,
    MAIN,
    TEXT,
    TokenizedPage,
    tokenize,
)
from keyfold.operators.joins import lookup_join
from keyfold.session import limit_arrow_batch_size

MIN_PAGES = 3
MIN_SHARE = 0.1

# Down-weight prose in repeated blocks (e.g. comments and teasers) and up-weight it in <main> or <article> elements.
_REPEATED_WEIGHT = 0.1
_MARKED_WEIGHT = 4.0

_LONGS = pa.list_(pa.int64())
_OUTLINE_TYPE = pa.struct(
    [("keys", _LONGS), ("kinds", pa.list_(pa.int8())), ("prose", pa.list_(pa.int32()))]
    + [
        (
            "counts",
            pa.list_(
                pa.struct(
                    [("key", pa.int64()), ("is_tag", pa.bool_()), ("count", pa.int32())]
                )
            ),
        )
    ]
)
_OCCURRENCE_TYPE = pa.struct(
    [
        ("vector", pa.int64()),
        ("parent", pa.int64()),
        ("order", pa.int64()),
        ("sound", pa.bool_()),
    ]
)
_PAGE_STATS_TYPE = pa.struct(
    [
        ("sightings", pa.list_(_OCCURRENCE_TYPE)),
        ("slots", pa.map_(pa.int64(), pa.int64())),
    ]
)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the article from ``html`` into ``text``: one line per block, entities decoded, whitespace collapsed.

    ``templates`` is the output of :func:`infer_templates` and is inferred from ``pages`` by default.
    Template text is excluded, as are elements marked up as boilerplate (menus, adverts, forms,
    comments, etc.). A page with no template, or without its host's article slot, falls back to its
    highest-scoring content block.

    Null or empty ``html`` produces empty text, and long pages are never truncated. A ``url`` that is
    null or has no host matches no template. All rows are preserved, including duplicates, as are all
    columns except an existing ``text``. Empty input produces empty output.
    """
    templates = infer_templates(pages) if templates is None else templates
    host_templates = checkpoint_and_cleanup(
        templates.select(
            "host", F.flatten("classes.texts").alias("constant"), "article_slot"
        )
    )

    @F.arrow_udf("string")
    def extract_udf(
        html: pa.Array, template_keys: pa.Array, article_slots: pa.Array
    ) -> pa.Array:
        rows = zip(
            html.to_pylist(), _to_python_lists(template_keys), article_slots.to_pylist()
        )
        return pa.array(
            [
                _extract_article(tokenize(page), set(keys), slot)
                for page, keys, slot in rows
            ],
            pa.string(),
        )

    joined = _with_host(pages).join(host_templates, "host", "left")
    passthrough_columns = (
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() != "text"
    )
    return joined.select(
        *passthrough_columns,
        extract_udf(text_or_empty("row.html"), "constant", "article_slot").alias(
            "text"
        ),
    )


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return the valid ``classes`` and ``article_slot`` for each ``host`` whose pages differ in their prose.

    Each class has its ``vector``, its ``parent`` vector, and the token keys of its ``texts``. A class
    must occur on at least ``min_pages`` distinct pages and at least ``min_share`` of the host's pages,
    which bounds the template size by the host's mean page size divided by ``min_share``. Pages with
    identical tokens are deduplicated.
    """

    @F.arrow_udf(from_arrow_type(_OUTLINE_TYPE))
    def outline_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [_build_outline(tokenize(page)) for page in html.to_pylist()], _OUTLINE_TYPE
        )

    @F.arrow_udf(from_arrow_type(_PAGE_STATS_TYPE))
    def page_stats_udf(page: pa.Array, members: pa.Array) -> pa.Array:
        page_rows, member_rows = (
            zip(*map(_to_python_lists, struct.flatten())) for struct in (page, members)
        )
        return pa.array(
            [
                _collect_page_stats(TokenizedPage(*row), *host)
                for row, host in zip(page_rows, member_rows)
            ],
            _PAGE_STATS_TYPE,
        )

    parsed = (
        _with_host(pages)
        .where("host <> ''")
        .select("host", outline_udf(text_or_empty("row.html")).alias("outline"))
    )
    outlines = checkpoint_and_cleanup(parsed.select("host", "outline.*").distinct())
    members = checkpoint_and_cleanup(
        _find_class_members(outlines, min_pages, min_share)
    )
    host_members = members.groupBy("host").agg(
        F.collect_list(F.struct("key", "vector", "fixed")).alias("all")
    )
    host_members = host_members.select(
        "host", F.struct("all.key", "all.vector", "all.fixed").alias("members")
    )
    stats_column = page_stats_udf(F.struct("keys", "kinds", "prose"), "members").alias(
        "seen"
    )
    stats = checkpoint_and_cleanup(
        lookup_join(outlines, host_members, ["host"], "inner")
        .select("host", stats_column)
        .select("host", "seen.*")
    )

    valid_classes = (
        stats.select("host", F.inline("sightings"))
        .groupBy("host", "vector")
        .agg(
            F.min("parent").alias("parent"),
            F.expr(
                "bool_and(sound) AND min(`order`) = max(`order`) AND min(parent) <=> max(parent) AS valid"
            ),
        )
        .where("valid")
    )
    text_keys = members.groupBy("host", "vector").agg(
        F.expr("collect_list(IF(is_tag, NULL, key)) AS texts")
    )
    classes_by_host = valid_classes.join(text_keys, ["host", "vector"]).groupBy("host")
    slot_votes = (
        stats.select("host", F.explode("slots"))
        .groupBy("host", "key")
        .agg(F.sum("value").alias("votes"))
    )
    article_slots = slot_votes.groupBy("host").agg(
        F.max(F.struct("votes", "key"))["key"].alias("article_slot")
    )
    classes = classes_by_host.agg(
        F.collect_list(F.struct("vector", "parent", "texts")).alias("classes")
    )
    return article_slots.join(classes, "host", "left")


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(
        F.regexp_extract(
            "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#\s]*)", 1
        )
    )
    return limit_arrow_batch_size(pages).select(
        F.struct("*").alias("row"), host.alias("host")
    )


def _find_class_members(
    outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each host's frequent tokens whose class contains a tag, with a hash of their occurrence ``vector``.

    A token is ``fixed`` if its count is the same on every page that contains it.
    """
    tokens = (
        outlines.select(
            "host", F.xxhash64("keys", "kinds", "prose").alias("page"), "counts"
        )
        .select("host", "page", F.inline("counts"))
        .groupBy("host", "key", "is_tag")
        .agg(
            F.bit_xor(F.xxhash64("page", "count")).alias("vector"),
            F.count("*").alias("pages"),
            (F.min("count") == F.max("count")).alias("fixed"),
        )
        .where(F.col("pages") >= min_pages)
    )
    page_counts = outlines.groupBy("host").count()
    frequent_tokens = lookup_join(tokens, page_counts, ["host"], "inner").where(
        F.col("pages") >= min_share * F.col("count")
    )
    class_has_tag = F.expr("bool_or(is_tag) OVER (PARTITION BY host, vector)")
    return (
        frequent_tokens.withColumn("tagged", class_has_tag)
        .where("tagged")
        .select("host", "key", "is_tag", "vector", "fixed")
    )


def _to_python_lists(column: pa.Array) -> list[list]:
    return [
        [] if items is None else items.tolist()
        for items in column.to_numpy(zero_copy_only=False)
    ]


def _build_outline(page: TokenizedPage) -> tuple:
    is_tag = {key: kind != TEXT for key, kind in zip(page.keys, page.kinds)}
    return (
        page.keys,
        page.kinds,
        page.prose,
        [(key, is_tag[key], n) for key, n in Counter(page.keys).items()],
    )


def _collect_page_stats(
    page: TokenizedPage, keys: list[int], vectors: list[int], fixed: list[bool]
) -> tuple[list, list]:
    """Return a page's distinct class occurrences and each slot's share of its prose, in thousandths."""
    vector_by_key = dict(zip(keys, vectors))
    is_fixed = dict(zip(keys, fixed))
    blocks, _ = _fill_slots(page, vector_by_key, is_fixed.get)
    total_prose = sum(block.prose for block in blocks)
    slot_votes = [
        (block.slot, round(1000 * block.prose / total_prose))
        for block in blocks
        if block.prose
    ]
    return (
        list(set(_iter_class_occurrences(page, vector_by_key, Counter(vectors)))),
        slot_votes,
    )


def _iter_class_occurrences(
    page: TokenizedPage,
    vector_by_key: Mapping[int, int],
    class_sizes: Mapping[int, int],
) -> Iterator[tuple]:
    """Yield the vector, parent vector, token order hash and validity of each class occurrence.

    An occurrence is invalid if a token of an outer class interrupts it, or if it is not delimited by
    an opening and a closing tag.
    """
    open_classes: dict[int, list[int]] = {}
    for position, key in enumerate(page.keys):
        vector = vector_by_key.get(key)
        if vector is None:
            continue
        positions = open_classes.setdefault(vector, [])
        while next(reversed(open_classes)) != vector:
            yield open_classes.popitem()[0], None, 0, False
        positions.append(position)
        if len(positions) == class_sizes[vector]:
            open_classes.popitem()
            is_valid = (
                page.kinds[positions[0]] > CLOSE and page.kinds[position] == CLOSE
            )
            yield vector, next(reversed(open_classes), None), hash(
                tuple(page.keys[index] for index in positions)
            ), is_valid


@dataclass(eq=False)
class _ContentBlock:
    """An element that defines a ``slot``, with its token range (``start`` to ``end``) and weighted prose score."""

    slot: int
    start: int
    end: int = 0
    prose: float = 0.0
    article: _ContentBlock | None = None
    in_main: bool = False


class _Scope(NamedTuple):
    box: _ContentBlock
    weight: float
    rank: int = FLOW


def _iter_slots(page: TokenizedPage) -> Iterator[int | None]:
    """Yield each token's slot id, or None if it opens no block. Blocks sharing a key are distinguished by their order."""
    key_counts = Counter()
    for key, kind in zip(page.keys, page.kinds):
        if kind >= BOX:
            key_counts[key] += 1
        yield key ^ key_counts[key] if kind >= BOX else None


def _fill_slots(
    page: TokenizedPage,
    template_keys: Container[int],
    defines_slot: Callable[[int], bool],
) -> tuple[list[_ContentBlock], dict[int, _Scope]]:
    """Return the blocks that define a slot, and the scope of each non-template, non-boilerplate text by position."""
    blocks = []
    text_scopes = {}
    scope_stack = [_Scope(_ContentBlock(0, 0), 1.0)]
    for position, (key, kind, slot) in enumerate(
        zip(page.keys, page.kinds, _iter_slots(page))
    ):
        block, weight, rank = scope = scope_stack[-1]
        if kind == TEXT:
            if weight and key not in template_keys:
                block.prose += (
                    weight
                    * max(page.prose[position], 1)
                    * (_MARKED_WEIGHT if block.in_main else 1.0)
                )
                text_scopes[position] = scope
        elif kind == CLOSE:
            scope_stack.pop().box.end = position
        elif kind < BOX:
            scope_stack.append(_Scope(block, weight, max(rank, kind)))
        elif kind == FURNITURE or not weight:
            scope_stack.append(_Scope(block, 0.0))
        elif not defines_slot(key):
            scope_stack.append(_Scope(block, _REPEATED_WEIGHT, rank))
        else:
            blocks.append(
                block := _ContentBlock(
                    slot,
                    position,
                    article=block.article,
                    in_main=block.in_main or kind >= MAIN,
                )
            )
            if kind == ARTICLE:
                block.article = block
            scope_stack.append(_Scope(block, weight, rank))
    return blocks, text_scopes


def _extract_article(
    page: TokenizedPage, template_keys: Container[int], slot: int | None
) -> str:
    """Extract the text of the slot's block, or of its enclosing article element, starting at the headline.

    Inside a main element, or when no template identifies the block, blocks with the same key are included.
    """
    _unflag_slot_and_ancestors(slot, page)
    blocks, text_scopes = _fill_slots(page, template_keys, lambda key: True)
    if not blocks:
        return ""
    best_block = max(blocks, key=lambda block: (block.slot == slot, block.prose))
    parts = [best_block.article or best_block]
    if not best_block.article and (best_block.in_main or best_block.slot != slot):
        parts = [
            block
            for block in blocks
            if page.keys[block.start] == page.keys[best_block.start]
        ]
    body = [
        position
        for position in text_scopes
        if parts[0].start < position < parts[-1].end
    ]
    has_headline = any(text_scopes[position].rank == HEADLINE for position in body)
    return "\n".join(
        page.texts[position]
        for position in (
            [] if has_headline else _find_headline_and_lead(text_scopes, parts[0])
        )
        + body
    )


def _unflag_slot_and_ancestors(slot: int | None, page: TokenizedPage) -> None:
    """Clear the boilerplate flag on the article slot and its ancestors in place, regardless of their markup."""
    open_elements = []
    for position, token_slot in enumerate(
        _iter_slots(page) if slot is not None else ()
    ):
        if page.kinds[position] == CLOSE:
            open_elements.pop()
        elif page.kinds[position] != TEXT:
            open_elements.append(position)
        if token_slot == slot:
            for index in open_elements:
                page.kinds[index] = (
                    BOX if page.kinds[index] == FURNITURE else page.kinds[index]
                )
            return


def _find_headline_and_lead(
    text_scopes: Mapping[int, _Scope], body: _ContentBlock
) -> list[int]:
    """Return the positions of the headline and lead before ``body``, falling back to a heading in an enclosing block."""
    preceding = [
        (position, scope)
        for position, scope in text_scopes.items()
        if position < body.start
    ]
    titles = [
        (rank, position)
        for position, (block, _, rank) in preceding
        if rank == HEADLINE
        or (rank == HEADING and block.end > body.end and not body.article)
    ]
    if not titles:
        return []
    start = max(titles)[1]
    return [
        position
        for position, (block, _, _) in preceding
        if position >= start and (block is text_scopes[start].box or block.in_main)
    ]
