"""Main text extraction for web pages, using the host template's slot with the most variable content."""

import json
import math
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json

from lakegauge.functions.expressions import column, unique_column_name
from lakegauge.llm.blocks import decode_utf8, map_blocks, encode_utf8
from lakegauge.llm.markup import HEADING_TAGS, TextBlock, Element, parse_page
from lakegauge.llm.page_templates import infer_templates, extract_host
from lakegauge.operators.joins import join_per_key

# Above this ratio of fixed to variable text, a host's pages are duplicates that share content as well as a template.
_COPIES_RATIO = 9


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add ``text``: the text blocks of each page's article, in document order and joined by two newlines.

    ``templates`` is the output of ``infer_templates`` and is inferred from ``pages`` by default. The article is the
    slot with the most variable non-link text across the host's pages, plus its title. Fixed template text is excluded,
    as are elements marked up as menus, adverts, comments and similar boilerplate. A page without a template (e.g. one
    with a null URL) is scored on its own text. Character references are decoded and whitespace within a block is
    collapsed. Null or empty HTML yields an empty string. All rows are returned, including duplicates.

    Templates are broadcast if they are small; otherwise the join spreads large hosts across tasks to handle skew.
    """
    if templates is None:
        templates = infer_templates(
            pages, url_column=url_column, html_column=html_column
        )
    host_column = unique_column_name("host", pages)
    template_column = unique_column_name("template", pages)
    host_templates = templates.select(
        col("host").alias(host_column),
        to_json(struct("fixed_texts", "slots")).alias(template_column),
    )
    joined = join_per_key(
        pages.withColumn(host_column, extract_host(column(url_column))),
        host_templates,
        [host_column],
        "left",
    )
    text = map_blocks(
        _extract_block,
        pa.string(),
        encode_utf8(column(html_column)),
        encode_utf8(col(template_column)),
    )
    return joined.withColumn("text", text).drop(host_column, template_column)


class _PageTemplate:
    def __init__(self, template_json: bytes):
        content = json.loads(template_json or "{}")
        self.slots = {slot["token"]: slot for slot in content.get("slots", ())}
        self.fixed_texts = set(content.get("fixed_texts", ()))
        fixed_length, variable_length = (
            sum(slot[key] for slot in self.slots.values())
            for key in ("fixed", "variable")
        )
        if fixed_length > _COPIES_RATIO * variable_length:
            self.slots, self.fixed_texts = {}, set()

    def main_slot(
        self, elements: Sequence[Element], blocks: Sequence[TextBlock]
    ) -> int:
        """Return the token of the container with the most variable non-link text.

        Containers in the template use host-level statistics; others use this page's. Containers that repeat within a
        page, such as comments and teasers, are down-weighted.
        """
        occurrences = Counter(
            element.token for element in elements if element.slot is element
        )
        non_link_chars = Counter()
        for block in blocks:
            non_link_chars[block.element.slot.token] += (
                0 if block.token in self.fixed_texts else block.prose
            )

        def score_slot(token: int) -> float:
            slot = self.slots.get(token) or {
                "variable": non_link_chars[token],
                "occurrences": occurrences[token],
                "pages": 1,
            }
            return slot["variable"] / math.sqrt(slot["occurrences"] * slot["pages"])

        return max(occurrences, key=score_slot)

    def notices_in(self, main_token: int) -> set[int]:
        """Return the tokens of the fixed texts to remove as boilerplate.

        If the main slot is mostly fixed text, as with near-duplicate pages, they are unreliable and none are returned.
        """
        slot = self.slots.get(main_token)
        return set() if slot and slot["fixed"] > slot["variable"] else self.fixed_texts

    def repeats(self, element: Element) -> bool:
        slot = self.slots.get(element.token)
        return slot is not None and slot["occurrences"] > slot["pages"]


def _extract_block(pages: list[bytes], stored_templates: list[bytes]) -> list[str]:
    templates = {
        template_json: _PageTemplate(template_json)
        for template_json in set(stored_templates)
    }
    return [
        _extract_page_text(page, templates[template_json])
        for page, template_json in zip(decode_utf8(pages), stored_templates)
    ]


def _extract_page_text(page: str, template: _PageTemplate) -> str:
    nodes = parse_page(page)
    elements = [
        node for node in nodes if isinstance(node, Element) and not node.is_furniture
    ]
    blocks = [
        node
        for node in nodes
        if isinstance(node, TextBlock) and not node.element.is_furniture
    ]
    main_token = template.main_slot(elements, blocks)
    fixed_tokens = template.notices_in(main_token)

    main_containers = [element for element in elements if element.token == main_token]
    article_elements = {
        next(
            (
                ancestor
                for ancestor in container.and_ancestors()
                if ancestor.tag == "article"
            ),
            container,
        )
        for container in main_containers
    }
    main_ancestors = {
        ancestor
        for container in main_containers
        for ancestor in container.and_ancestors()
    }
    widgets = _find_widgets(blocks, main_token, fixed_tokens, template) - main_ancestors
    for element in elements:
        if element.parent in article_elements and element not in widgets:
            article_elements.add(element)

    variable_blocks = [block for block in blocks if block.token not in fixed_tokens]
    article_elements.update(
        _find_outer_article_elements(variable_blocks, article_elements, main_containers)
    )
    return "\n\n".join(
        block.text for block in variable_blocks if block.element in article_elements
    )


def _find_widgets(
    blocks: Sequence[TextBlock],
    main_token: int,
    fixed_tokens: set[int],
    template: _PageTemplate,
) -> set[Element]:
    """Find containers to exclude even when they are nested inside the article.

    These are link lists, containers with fixed template text, and repeated records after the end of the article.
    """
    non_link_chars, total_chars = Counter(), Counter()
    for block in blocks:
        non_link_chars[block.element.slot] += (
            len(block.text) if block.element.tag == "h1" else block.prose
        )
        total_chars[block.element.slot] += len(block.text)
    widgets = {
        slot for slot, total in total_chars.items() if 2 * non_link_chars[slot] < total
    }
    widgets.update(
        block.element.slot for block in blocks if block.token in fixed_tokens
    )
    for block in reversed(blocks):
        if block.element.slot.token == main_token:
            break
        widgets.update(filter(template.repeats, block.element.and_ancestors()))
    return widgets


def _find_outer_article_elements(
    blocks: Sequence[TextBlock],
    article_elements: set[Element],
    main_containers: Sequence[Element],
) -> list[Element]:
    """Find elements that belong to the article but are outside its main containers.

    If the containers are sections, this includes their sibling text. The title is the last ``h1`` before the body,
    falling back to a heading immediately before it.
    """
    body_start = next(
        (
            index
            for index, block in enumerate(blocks)
            if block.element in article_elements
        ),
        None,
    )
    if body_start is None:
        return []
    parent_slots = {
        container.parent.slot for container in main_containers if container.parent
    }
    is_sectioned = len(main_containers) > 1 or main_containers[0].tag == "section"
    sibling_blocks = [
        block
        for block in blocks
        if block.element.slot in parent_slots and 2 * block.prose >= len(block.text)
    ]
    sibling_elements = [
        block.element
        for block in sibling_blocks
        if is_sectioned and block.element.slot.parent
    ]
    if any(element.tag == "h1" for element in article_elements):
        return sibling_elements
    preceding_elements = [block.element for block in blocks[:body_start]]
    adjacent_headings = [
        element
        for element in preceding_elements[-1:]
        if element.tag in HEADING_TAGS and element.slot in parent_slots
    ]
    return sibling_elements + (
        [element for element in preceding_elements if element.tag == "h1"][-1:]
        or adjacent_headings
    )
