"""Infer each host's page template from token equivalence classes.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003. A token is an element or text
block, distinguished by its path. Its occurrence vector holds its count on each of the host's pages. Tokens generated by
the same template fragment occur equally often on any given page, so tokens with the same vector form an equivalence
class. A class is valid if it is frequent, contains markup, is consistently ordered across pages and is nested in at
most one other class. The valid classes make up the template; all other text fills the slots of its containers.

Vectors are compared by an aggregated hash, so a host's pages never have to be collected into one task, however many
there are.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, posexplode, regexp_extract

from lakegauge.functions.expressions import column, alias_columns
from lakegauge.llm.blocks import decode_utf8, map_blocks, encode_utf8
from lakegauge.llm.columns import null_to_empty
from lakegauge.llm.markup import TextBlock, parse_page
from lakegauge.operators.joins import StoredPartners
from lakegauge.sources.scratch import materialize

_TOKEN_TYPE = pa.struct(
    [
        ("token", pa.int64()),
        ("parent", pa.int64()),
        ("slot", pa.int64()),
        ("is_text", pa.bool_()),
        ("prose", pa.int64()),
        ("occurrences", pa.int64()),
    ]
)


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname of a URL, with or without a scheme. Null yields an empty string."""
    return regexp_extract(
        lower(null_to_empty(url)),
        r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)",
        1,
    )


def infer_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.2,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return one row per ``host`` that has a template, with its ``fixed_texts`` tokens and its ``slots``.

    Each slot holds its container's ``token``, ``pages`` and ``occurrences``, and its ``fixed`` and ``variable`` prose
    character counts. A class must appear on at least ``min_pages`` pages and ``min_share`` of the host's pages, which
    bounds the template size by the mean tokens per page divided by ``min_share``. Identical pages are deduplicated.
    Pages without a host are ignored.
    """
    tokens_df = _extract_page_tokens(pages, url_column, html_column)
    vectors_df = materialize(
        tokens_df.groupBy("host", "token").agg(
            *alias_columns(
                pages="count(*)",
                occurrences="sum(occurrences)",
                vector="bit_xor(xxhash64(page, occurrences))",
                prose="sum(prose * occurrences)",
                parent="min(parent)",
                slot="min(slot)",
                is_text="min(is_text)",
            )
        )
    )
    page_counts_df = vectors_df.filter("parent IS NULL").select(
        "host", *alias_columns(host_pages="pages")
    )
    recurring_df = StoredPartners.of(page_counts_df, ["host"]).join(
        vectors_df.filter(col("pages") >= min_pages)
    )
    frequent_tokens = StoredPartners.of(
        recurring_df.filter(col("pages") >= min_share * col("host_pages")),
        ["host", "token"],
    )
    return _with_slots(
        _filter_nested_classes(
            _filter_consistently_ordered(frequent_tokens, tokens_df)
        ),
        vectors_df,
    )


def _extract_page_tokens(
    pages: DataFrame, url_column: str, html_column: str
) -> DataFrame:
    """Return one row per token of each distinct page. Each page is parsed once, and only hashes and counts are kept."""
    html_bytes = encode_utf8(column(html_column))
    with_host_df = pages.select(
        *alias_columns(host=extract_host(column(url_column)), html=html_bytes)
    ).filter("host != ''")
    tokens = map_blocks(
        lambda block: [_count_tokens(html) for html in decode_utf8(block)],
        pa.list_(_TOKEN_TYPE),
        col("html"),
    )
    parsed_df = with_host_df.select(
        "host", *alias_columns(page="xxhash64(html)", tokens=tokens)
    )
    deduplicated_df = materialize(parsed_df.dropDuplicates(["host", "page"]))
    exploded_df = deduplicated_df.select(
        "host", "page", posexplode("tokens").alias("position", "counted")
    )
    return exploded_df.select("host", "page", "position", "counted.*")


def _count_tokens(html: str) -> list[tuple]:
    """Count each distinct token, in order of first occurrence. Boilerplate elements get a prose length of zero."""
    metadata, occurrences = {}, {}
    for node in parse_page(html):
        occurrences[node.token] = occurrences.get(node.token, 0) + 1
        if isinstance(node, TextBlock):
            element = node.element
            metadata[node.token] = (
                element.token,
                element.slot.token,
                True,
                0 if element.is_furniture else node.prose,
            )
        else:
            metadata[node.token] = (
                node.parent and node.parent.token,
                node.slot.token,
                False,
                0,
            )
    return [(token, *fields, occurrences[token]) for token, fields in metadata.items()]


def _filter_consistently_ordered(
    frequent_tokens: StoredPartners, tokens_df: DataFrame
) -> DataFrame:
    """Keep the frequent tokens whose rank within their class is the same on every page."""
    class_tokens_df = frequent_tokens.join(
        tokens_df.select("host", "page", "position", "token")
    )
    consistent_df = (
        class_tokens_df.groupBy("host", "page", "vector")
        .agg(
            *alias_columns(
                members="sort_array(collect_list(struct(position, token))).token"
            )
        )
        .select("host", posexplode("members").alias("rank", "token"))
        .groupBy("host", "token")
        .agg(*alias_columns(is_steady="min(rank) = max(rank)"))
        .filter("is_steady")
    )
    return materialize(frequent_tokens.join(consistent_df))


def _filter_nested_classes(tokens_df: DataFrame) -> DataFrame:
    """Keep the tokens whose class contains an element and is nested in at most one other class.

    Repeated non-template text, such as an article copied to many pages, fails one of these checks.
    """
    parents_df = tokens_df.select(
        "host", *alias_columns(parent="token", outer_vector="vector")
    )
    outer_class = "nullif(outer_vector, vector)"
    valid_classes_df = (
        tokens_df.join(parents_df, ["host", "parent"], "left")
        .groupBy("host", "vector")
        .agg(
            *alias_columns(
                is_valid=f"NOT min(is_text) AND min({outer_class}) <=> max({outer_class})"
            )
        )
        .filter("is_valid")
    )
    return tokens_df.join(valid_classes_df, ["host", "vector"], "left_semi")


def _with_slots(template_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    prose_totals_df = vectors_df.groupBy("host", "slot").agg(
        *alias_columns(all_prose="sum(prose)")
    )
    slots_df = template_df.groupBy("host", "slot").agg(
        *alias_columns(
            pages="max(pages) FILTER (WHERE token = slot)",
            occurrences="max(occurrences) FILTER (WHERE token = slot)",
            fixed="sum(prose)",
            texts="collect_list(token) FILTER (WHERE is_text)",
        )
    )
    slot = "struct(slot AS token, pages, occurrences, fixed, all_prose - fixed AS variable)"
    return (
        slots_df.join(prose_totals_df, ["host", "slot"])
        .groupBy("host")
        .agg(
            *alias_columns(
                fixed_texts="flatten(collect_list(texts))",
                slots=f"collect_list({slot}) FILTER (WHERE pages > 0)",
            )
        )
    )
