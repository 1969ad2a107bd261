"""Main-text extraction using per-host template inference (based on Arasu and Garcia-Molina, 2003).

A token is an element or text block, identified by its path from the root. Tokens with the same occurrence vector
(per-page counts across a host) come from the same part of the template and form an equivalence class. Valid classes
are nested to build the template. Its variable regions are slots, and the slot containing most of the host's
variable text is the article.
"""

import json
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreglass.llm.batches import map_slices, with_computed_columns
from foreglass.llm.columns import clean_utf8, unique_column_name, url_host
from foreglass.llm.html_outline import (
    PARAGRAPH_TAGS,
    TextBlock,
    Element,
    Outline,
    hash_token,
)
from foreglass.llm.joins import Lookup
from foreglass.runtime import materialize, repartition_if_small

_TOKEN_SCHEMA = (
    "host string, page long, content long, token long, parent long, is_text boolean, position long, n long,"
    " chars double, link_chars double"
)
_MIN_PAGES = 3
# Down-weight text in repeated records, such as comments and teasers, when selecting the main slot.
_RECORD_WEIGHT = 0.25
_MAIN_CONTENT_SHARE = 0.5
_MAX_SURROUNDING_PROSE = 0.15
_MAX_LINK_SHARE = 0.7


def extract_main_text(
    pages_df: DataFrame, templates_df: DataFrame | None = None
) -> DataFrame:
    """Extract the article from each full ``html`` page into ``text``, as space-separated blocks in document order.

    ``templates_df`` is the output of ``infer_templates`` and is inferred from ``pages_df`` by default. Fixed template
    text, link lists and elements marked up as boilerplate (menus, adverts, comments, etc.) are excluded. If a host has
    no template, slots are scored from the page alone. Pages that are null, empty or have no article produce an
    empty string. All rows are preserved, and any existing ``text`` column is replaced.
    """
    occurrences_df = _extract_token_occurrences(pages_df)
    templates_df = (
        _infer_from_occurrences(occurrences_df, _MIN_PAGES)
        if templates_df is None
        else templates_df
    )
    # A layout is the subset of a host's template found on a page, so its size is bounded by the page, not the host.
    page_tokens_df = materialize(
        _tokens_by_page(occurrences_df, _build_token_lookup(templates_df, "templates")),
        "page-templates",
    )
    layout_by_page = Lookup(
        page_tokens_df.select("page", F.xxhash64("tokens").alias("layout")),
        "page-layouts",
    )
    tokens_by_layout = Lookup(
        page_tokens_df.select(
            F.xxhash64("tokens").alias("layout"), "tokens"
        ).distinct(),
        "layouts",
    )
    page_col, layout_col, tokens_col = (
        unique_column_name(pages_df, name) for name in ("page", "layout", "tokens")
    )

    def extract_batch(markups: pa.StringArray, layouts_json: pa.StringArray) -> list:
        layouts_json = layouts_json.fill_null("[]").dictionary_encode()
        templates = [
            _build_page_template(json.loads(text))
            for text in layouts_json.dictionary.to_pylist()
        ]
        pairs = zip(markups.to_pylist(), layouts_json.indices.to_pylist())
        return [[templates[i].main_text(Outline(markup)) for markup, i in pairs]]

    with_layout_df = layout_by_page.join(
        repartition_if_small(pages_df).withColumn(page_col, _page_key()),
        page_col,
        "left",
        layout=layout_col,
    )
    joined_df = tokens_by_layout.join(
        with_layout_df, layout_col, "left", spread_by=page_col, tokens=tokens_col
    )
    return with_computed_columns(
        joined_df, [clean_utf8("html"), F.col(tokens_col)], "text string", extract_batch
    ).drop(page_col, layout_col, tokens_col)


def infer_templates(pages_df: DataFrame, min_pages: int = _MIN_PAGES) -> DataFrame:
    """Infer templates from all pages with a host, returning one row per ``host`` and slot or fixed-text ``token``.

    A token is eligible if it appears on at least ``min_pages`` pages that are not all duplicates, regardless of the
    host's total page count. Occurrence vectors are compared using a sum of hashes, which is partially aggregated in
    each task before the shuffle. No row ever collects more than one page's tokens.
    """
    return _infer_from_occurrences(_extract_token_occurrences(pages_df), min_pages)


def _page_key() -> Column:
    return F.xxhash64("url", "html")


def _token_key() -> Column:
    return F.xxhash64("host", "token").alias("key")


def _extract_token_occurrences(pages_df: DataFrame) -> DataFrame:
    pages_with_host_df = repartition_if_small(pages_df.select("url", "html")).filter(
        url_host("url") != ""
    )
    inputs = [clean_utf8("html"), url_host("url"), _page_key()]
    return materialize(
        map_slices(pages_with_host_df, inputs, _TOKEN_SCHEMA, _token_rows),
        "page-tokens",
    )


def _infer_from_occurrences(occurrences_df: DataFrame, min_pages: int) -> DataFrame:
    token_stats_df = occurrences_df.groupBy("host", "token", "parent", "is_text").agg(
        F.count("*").alias("n_pages"),
        F.min("page").alias("first_page"),
        F.sum(F.hash("page", "n").cast("long")).alias("vector"),
        F.sum(F.hash("page", F.lit(1).cast("long")).cast("long")).alias(
            "once_per_page"
        ),
        (F.min("content") != F.max("content")).alias("varied"),
        *(F.sum(name).alias(name) for name in ("position", "n", "chars", "link_chars")),
    )
    frequent_tokens = _build_token_lookup(
        token_stats_df.filter(F.col("varied") & (F.col("n_pages") >= min_pages)).drop(
            "varied"
        ),
        "shared-tokens",
    )
    # A page containing a text token also contains its whole class and its ancestors, so one page is enough to nest it.
    first_pages = Lookup(
        frequent_tokens.rows.filter("is_text").select("first_page").distinct(),
        "first-pages",
    )
    sample_pages_df = _tokens_by_page(
        first_pages.join(occurrences_df, "page", spread_by="token"), frequent_tokens
    )
    schema = "key long, fixed_chars double, class_size long"
    partial_stats_df = map_slices(
        sample_pages_df, [F.col("tokens"), F.col("page")], schema, _fixed_text_rows
    )
    fixed_stats_df = partial_stats_df.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("fixed_chars", "class_size"))
    )
    enriched_df = frequent_tokens.rows.join(fixed_stats_df, "key", "left").fillna(
        0, ["fixed_chars", "class_size"]
    )
    templates_df = enriched_df.filter(~F.col("is_text") | (F.col("class_size") > 0))
    return templates_df.drop("key", "parent", "first_page", "once_per_page")


def _build_token_lookup(tokens_df: DataFrame, label: str) -> Lookup:
    return Lookup(tokens_df.select(_token_key(), "*"), label)


def _tokens_by_page(occurrences_df: DataFrame, token_lookup: Lookup) -> DataFrame:
    """Return ``page, tokens``, where ``tokens`` is a JSON array of the ``token_lookup`` rows found on the page."""
    matched_df = token_lookup.join(
        occurrences_df.select("page", _token_key()), "key", spread_by="page"
    )
    token_struct = F.struct(
        *(name for name in token_lookup.rows.columns if name != "host")
    )
    return matched_df.groupBy("page").agg(
        F.to_json(F.sort_array(F.collect_set(token_struct))).alias("tokens")
    )


@dataclass(slots=True)
class _TokenStats:
    """Per-page statistics for a token: first position, occurrence count, and text and link character counts."""

    parent: int
    is_text: bool
    position: int
    n: int = 0
    chars: float = 0.0
    link_chars: float = 0.0

    def add(self, chars: float, link_chars: float) -> None:
        self.n += 1
        self.chars += chars
        self.link_chars += link_chars


def _token_rows(
    markups: pa.StringArray, hosts: pa.StringArray, page_keys: pa.Array
) -> list:
    rows = []
    for markup, host, page_key in zip(
        markups.to_pylist(), hosts.to_pylist(), page_keys.to_pylist()
    ):
        outline = Outline(markup)
        blocks = [block for block in outline.blocks if not block.element.is_furniture]
        token_stats = _element_tokens(outline, blocks)
        for block in blocks:
            role = block.element.role
            stats = token_stats.setdefault(
                hash_token(role, block.text), _TokenStats(role, True, block.position)
            )
            stats.add(len(block.text) - block.link_chars, block.link_chars)
        content_hash = hash_token(0, " ".join(block.text for block in blocks))
        rows += [
            (
                host,
                page_key,
                content_hash,
                token,
                s.parent,
                s.is_text,
                s.position,
                s.n,
                s.chars,
                s.link_chars,
            )
            for token, s in token_stats.items()
        ]
    return list(zip(*rows))


def _element_tokens(
    outline: Outline, blocks: list[TextBlock]
) -> dict[int, _TokenStats]:
    chars, link_chars = Counter(), Counter()
    for block in blocks:
        chars[block.element] += len(block.text) - block.link_chars
        link_chars[block.element] += block.link_chars
    elements = [element for element in outline.elements[1:] if not element.is_furniture]
    role_counts = Counter(element.role for element in elements)
    for element in reversed(elements):
        weight = (
            _RECORD_WEIGHT
            if role_counts[element.role] > 1 and element.tag not in PARAGRAPH_TAGS
            else 1
        )
        chars[element.parent] += weight * chars[element]
        link_chars[element.parent] += weight * link_chars[element]

    root = outline.elements[0]
    token_stats = {
        root.role: _TokenStats(
            root.role, False, root.position, 1, chars[root], link_chars[root]
        )
    }
    for element in elements:
        stats = token_stats.setdefault(
            element.role, _TokenStats(element.parent.role, False, element.position)
        )
        stats.add(chars[element], link_chars[element])
    return token_stats


def _fixed_text_rows(token_lists: pa.StringArray, page_keys: pa.Array) -> list:
    pages = zip(token_lists.to_pylist(), page_keys.to_pylist())
    return list(
        zip(
            *(
                row
                for tokens, page_key in pages
                for row in _nest_equivalence_classes(json.loads(tokens), page_key)
            )
        )
    )


def _nest_equivalence_classes(tokens: list[dict], page_key: int) -> list[tuple]:
    """Return ``(key, fixed_chars, class_size)`` rows for the slots and fixed text among a page's frequent tokens.

    Each text token is counted only on its first page, so summing over all pages gives the host totals.

    Classes are nested top-down, so a token is excluded if its parent is. Text is fixed only if it has an ancestor in
    the same equivalence class, or occurs once on every page containing an ancestor, as static layout text does. A
    sentence that merely recurs across many articles is not fixed.
    """
    children = defaultdict(list)
    for token in tokens:
        children[token["parent"] if token["token"] else None].append(token)
    slots, fixed_classes = [], defaultdict(list)
    stack = [(root, frozenset()) for root in children[None]]
    while stack:
        token, ancestor_classes = stack.pop()
        if not token["is_text"]:
            slots.append(token)
            classes = ancestor_classes | {token["vector"], token["once_per_page"]}
            stack += [(child, classes) for child in children[token["token"]]]
        elif token["vector"] in ancestor_classes and token["first_page"] == page_key:
            fixed_classes[token["vector"]].append(token)

    fixed_chars = Counter()
    for token in (token for members in fixed_classes.values() for token in members):
        fixed_chars[token["parent"]] += token["chars"]
    for slot in reversed(slots[1:]):
        fixed_chars[slot["parent"]] += fixed_chars[slot["token"]]

    text_rows = [
        (token["key"], 0, len(members))
        for members in fixed_classes.values()
        for token in members
    ]
    return [(slot["key"], fixed_chars[slot["token"]], 0) for slot in slots] + text_rows


def _build_page_template(tokens: list[dict]) -> "_Template":
    """Build a template from a page's slot and fixed-text tokens, ignoring incomplete equivalence classes."""
    slots, classes = [], defaultdict(list)
    for token in sorted(tokens, key=lambda token: token["position"]):
        if token["is_text"]:
            classes[token["vector"], token["class_size"]].append(token["token"])
        else:
            variable_chars = max(1, token["chars"] - token["fixed_chars"])
            slots.append(
                (
                    token["token"],
                    variable_chars / token["n"],
                    token["link_chars"] / token["n"],
                )
            )
    fixed_classes = [
        members for (_, size), members in classes.items() if len(members) == size
    ]
    return _Template(
        slots,
        fixed_classes,
        frozenset(token["token"] for token in tokens if token["n"] > token["n_pages"]),
    )


class _Template:
    """A page template: mean variable-text and link lengths per slot, and fixed text per class in its typical order.

    ``repeated`` holds the slots that occur more than once on at least one page.
    """

    def __init__(
        self,
        slots: list,
        fixed: list[list[int]],
        repeated: frozenset[int] = frozenset(),
    ):
        self._slots = {role: (chars, link_chars) for role, chars, link_chars in slots}
        self._fixed, self._repeated = fixed, repeated

    def main_text(self, outline: Outline) -> str:
        blocks = self._without_fixed_text(
            [block for block in outline.blocks if not block.element.is_furniture]
        )
        slots = {
            role: self._slots.get(role)
            or (stats.chars / stats.n, stats.link_chars / stats.n)
            for role, stats in _element_tokens(outline, blocks).items()
        }
        link_list_roles = {
            role
            for role, (chars, links) in slots.items()
            if links > _MAX_LINK_SHARE * (chars + links)
        }
        blocks = [
            block
            for block in blocks
            if not (block.link_chars and block.element.role in link_list_roles)
        ]
        main_slot, *extra_slots = self._main_slots(
            outline, blocks, {role: chars for role, (chars, _) in slots.items()}
        )

        content_elements = {main_slot, *extra_slots}
        if not any(slot.holds_headline for slot in content_elements):
            headlines = [
                b.element
                for b in blocks
                if b.element.tag == "h1" and b.position < main_slot.position
            ]
            content_elements.update(headlines[-1:])
        for element in outline.elements:
            if element.parent in content_elements:
                content_elements.add(element)
        return " ".join(
            block.text for block in blocks if block.element in content_elements
        )

    def _without_fixed_text(self, blocks: list[TextBlock]) -> list[TextBlock]:
        """Remove the fixed text of each equivalence class whose tokens all appear on the page in template order."""
        if not self._fixed:
            return blocks
        tokens = [hash_token(block.element.role, block.text) for block in blocks]
        first_positions = {token: i for i, token in reversed(list(enumerate(tokens)))}
        matched_tokens = set()
        for members in self._fixed:
            positions = [first_positions.get(token) for token in members]
            if None not in positions and positions == sorted(positions):
                matched_tokens.update(members)
        return [
            block for block, token in zip(blocks, tokens) if token not in matched_tokens
        ]

    def _main_slots(
        self, outline: Outline, blocks: list[TextBlock], mean_chars: dict[int, float]
    ) -> list[Element]:
        """Return the deepest slot containing most of the text, plus the headline's ``article`` if they are disjoint.

        A plausible ``article`` is never split. It is also the fallback when the selected slot is missing from the
        template, contains the article, or consists of repeated records such as comments.
        """
        direct_chars = Counter()
        for block in blocks:
            direct_chars[block.element] += len(block.text)
        nonempty = set(direct_chars)
        for element in reversed(outline.elements[1:]):
            if element in nonempty:
                nonempty.add(element.parent)

        def score(element: Element) -> float:
            return mean_chars[element.role] if element in nonempty else 0

        slot = root = outline.elements[0]
        has_repeated_records = False
        while containers := [
            child
            for child in slot.children
            if child in nonempty and child.tag not in PARAGRAPH_TAGS
        ]:
            best_child = max(containers, key=score)
            total_chars = direct_chars[slot] + sum(map(score, slot.children))
            prose_chars = direct_chars[slot] + sum(
                score(c)
                for c in slot.children
                if c.tag in PARAGRAPH_TAGS and c.tag != "h1"
            )
            is_repeated = sum(child.role == best_child.role for child in containers) > 1
            has_repeated_records |= (
                best_child.role in self._repeated
                and prose_chars < _MAIN_CONTENT_SHARE * total_chars
            )
            if (
                is_repeated
                or score(best_child) < _MAIN_CONTENT_SHARE * total_chars
                or prose_chars > _MAX_SURROUNDING_PROSE * total_chars
            ):
                break
            slot = best_child

        articles = [
            element
            for element in outline.elements
            if element.tag == "article" and not element.is_furniture
        ]
        article = max(
            articles,
            key=lambda element: (element.holds_headline, score(element)),
            default=None,
        )
        if not article or not (
            article.holds_headline
            or score(article) >= _MAIN_CONTENT_SHARE * score(root)
        ):
            return [slot]
        is_disjoint = not _encloses(slot, article) and not _encloses(article, slot)
        return (
            [slot, article]
            if slot.role in self._slots and is_disjoint and not has_repeated_records
            else [article]
        )


def _encloses(ancestor: Element, element: Element | None) -> bool:
    while element and element is not ancestor:
        element = element.parent
    return element is ancestor
