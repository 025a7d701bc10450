"""Line deduplication using a fixed-depth log template tree.

As in log parsing (He et al., "Drain", 2017), obviously variable tokens are masked first. Each line is then routed to a
leaf by its token count and leading tokens. Within a leaf, tokens are counted per position, and a line's least frequent
tokens are replaced with ``<*>`` to form its template. Counts can be aggregated in any order, so a skewed leaf never has
to fit in a single task, and the result does not depend on row order.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    broadcast,
    col,
    collect_list,
    concat_ws,
    exists,
    expr,
    get,
    lit,
    ltrim,
    nvl,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from lakegauge.functions.expressions import column, alias_columns, unique_column_name
from lakegauge.llm.columns import bind_once, text_hash_key, split_words
from lakegauge.operators.combine import union_by_name
from lakegauge.operators.joins import StoredPartners, join_per_key
from lakegauge.sources.scratch import materialize

WILDCARD = "<*>"

# A leaf with more distinct lines than this is treated as skewed and distributed across tasks.
MAX_ORDINARY_LEAF = 500

# Matches a URL or a token containing a digit or an at sign.
_VARIABLE_TOKEN_PATTERN = r"(?<!\S)(?:[^\s\d@]*+[\d@]|\w++://)\S*+"

# Maximum size, in 64-bit words, of the bitmap of lines in frequent leaves, regardless of corpus size.
_BITMAP_WORDS = 2**20


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for parsing lines and detecting recurring templates.

    Lines share a template only if they have the same token count, the same ``leading_tokens``, and matching tokens in
    at least ``constant_percent`` of positions. Lines containing only variable tokens are not masked, so that numeric
    rows do not all match. A template is recurring if it appears in at least ``min_documents`` distinct texts. Exact
    duplicate documents count once; otherwise all of their lines would be removed.
    """

    leading_tokens: int = 2
    constant_percent: int = 70
    min_documents: int = 2

    def __post_init__(self):
        if (
            self.leading_tokens < 0
            or not 0 < self.constant_percent <= 100
            or self.min_documents < 2
        ):
            raise ValueError(
                "give no negative depth, a percentage above 0 and at least two documents"
            )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that match a recurring template from each text, and add ``n_dropped_lines``.

    With ``keep_first``, each template's lines are kept in the text with the smallest id, so one copy of the content
    shared by near-duplicates remains in the corpus. Lines are split on ``\\n``. Blank lines are kept, and retained
    lines are unchanged. All rows are returned, and identical texts produce identical results. Null text stays null;
    text with all lines removed becomes an empty string.
    """
    recurring_lines = _find_recurring_lines(docs, tree, id_column, text_column)
    if keep_first:
        recurring_lines = recurring_lines.filter("text_key != first_holder.text_key")
    join_key = unique_column_name("text_key", docs)
    dropped_column = unique_column_name("dropped", docs)
    dropped_by_text = recurring_lines.groupBy(col("text_key").alias(join_key)).agg(
        sort_array(collect_list("line_no")).alias(dropped_column)
    )
    text = column(text_column)
    line_numbers = col(dropped_column)
    joined = join_per_key(
        docs.withColumn(join_key, text_hash_key(text)),
        dropped_by_text,
        [join_key],
        "left",
    )
    output_columns = {
        text_column: when(line_numbers.isNull(), text).otherwise(
            _remove_lines(text, line_numbers)
        ),
        "n_dropped_lines": nvl(array_size(line_numbers), lit(0)).cast("bigint"),
    }
    return joined.withColumns(output_columns).drop(join_key, dropped_column)


def find_recurring_templates(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each recurring ``template``, with ``<*>`` where its lines differ, and its ``n_documents``."""
    recurring_lines = _find_recurring_lines(docs, tree, id_column, text_column)
    group_keys = ["leaf", "template", "n_documents"]
    tokens = (
        recurring_lines.select(*group_keys, "masked")
        .distinct()
        .select(*group_keys, _posexplode_tokens())
    )
    template_tokens = tokens.groupBy(*group_keys, "position").agg(
        *alias_columns(token=f"if(min(token) = max(token), min(token), '{WILDCARD}')")
    )
    templates = template_tokens.groupBy(*group_keys).agg(
        *alias_columns(tokens="sort_array(collect_list(struct(position, token))).token")
    )
    return templates.select(
        *alias_columns(template="array_join(tokens, ' ')"), "n_documents"
    )


def _find_recurring_lines(
    docs: DataFrame, tree: TemplateTreeConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each distinct text's lines that match a recurring template, with ``n_documents`` and ``first_holder``."""
    leaf = _leaf_hash(col("line"), tree)
    parsed_lines = materialize(
        _filter_frequent_leaves(
            _explode_lines(docs, id_column, text_column), leaf, tree.min_documents
        )
        .groupBy("text_key", "line_no", "line")
        .agg(*alias_columns(id="min(id)"))
        .select(
            "text_key",
            "line_no",
            "id",
            *alias_columns(leaf=leaf, masked=_mask_line(col("line"))),
        )
        .withColumn("shape", xxhash64("masked"))
    )
    joined = join_per_key(
        parsed_lines,
        _generalise_masked_lines(parsed_lines, tree),
        ["leaf", "shape"],
        "left",
    )
    templated_lines = joined.withColumn("template", nvl("template", "shape"))
    template_docs = templated_lines.groupBy("leaf", "template", "text_key").agg(
        *alias_columns(id="min(id)")
    )
    template_counts = template_docs.groupBy("leaf", "template").agg(
        *alias_columns(
            n_documents="count(*)",
            first_holder="min(struct(id IS NULL AS has_no_id, id, text_key))",
        )
    )
    return join_per_key(
        templated_lines,
        template_counts.filter(col("n_documents") >= tree.min_documents),
        ["leaf", "template"],
    )


def _explode_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Explode documents into one row per non-blank line."""
    text = column(text_column)
    texts = docs.select(
        *alias_columns(id=column(id_column), text_key=text_hash_key(text), text=text)
    )
    lines = texts.select(
        "id", "text_key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(ltrim("line", lit(string.whitespace)) != "")


def _leaf_hash(line: Column, tree: TemplateTreeConfig) -> Column:
    """Hash a line's path through the tree: its token count and masked leading tokens."""
    prefix = regexp_extract(line, rf"^(?:\s*+\S++){{0,{tree.leading_tokens:d}}}", 0)
    return xxhash64(size(split_words(line)), _mask_tokens(prefix))


def _filter_frequent_leaves(
    lines: DataFrame, leaf: Column, min_lines: int
) -> DataFrame:
    """Prune leaves with too few lines to contain a recurring template, before any text is shuffled.

    Line hashes from the remaining leaves are recorded in a bitmap, so the second scan can skip parsing the pruned
    lines. False positives from bit collisions only cause extra work.
    """
    hashed_lines = lines.withColumn("line_hash", xxhash64("line"))
    leaf_assignments = materialize(hashed_lines.select("line_hash", leaf.alias("leaf")))
    frequent_leaves = (
        leaf_assignments.groupBy("leaf")
        .count()
        .filter(col("count") >= min_lines)
        .select("leaf")
    )
    word_index = pmod(shiftright("line_hash", 6), _BITMAP_WORDS).alias("word")
    bit_index = "int(line_hash & 63)"
    candidate_hashes = join_per_key(
        leaf_assignments, frequent_leaves, ["leaf"], "left_semi"
    )
    bitmap = candidate_hashes.groupBy(word_index).agg(
        *alias_columns(bits=f"bit_or(shiftleft(1L, {bit_index}))")
    )
    return (
        hashed_lines.select("*", word_index)
        .join(broadcast(bitmap), "word")
        .filter(f"getbit(bits, {bit_index}) = 1")
    )


def _mask_tokens(line: Column) -> Column:
    return split_words(regexp_replace(line, _VARIABLE_TOKEN_PATTERN, WILDCARD))


def _mask_line(line: Column) -> Column:
    def unmask_if_all_wildcards(tokens: Column) -> Column:
        return when(exists(tokens, lambda token: token != WILDCARD), tokens).otherwise(
            split_words(line)
        )

    return concat_ws(" ", bind_once(_mask_tokens(line), unmask_if_all_wildcards))


def _posexplode_tokens() -> Column:
    return posexplode(split("masked", " ")).alias("position", "token")


def _generalise_masked_lines(
    parsed_lines: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Return the ``template`` of each distinct masked line that shares enough tokens with others in its leaf.

    Other lines can only match identical masked lines, so they serve as their own templates.
    """
    n_constant_expr = (
        f"int((size(split(masked, ' ')) * {tree.constant_percent:d}L + 99) div 100)"
    )
    masked_lines = (
        parsed_lines.select("leaf", "shape", "masked")
        .distinct()
        .withColumn("n_constant", expr(n_constant_expr))
    )
    return union_by_name(
        map(_build_templates, _find_shared_tokens(materialize(masked_lines)))
    )


def _find_shared_tokens(masked_lines: DataFrame) -> list[DataFrame]:
    """Find tokens that occur at the same position in multiple masked lines of a leaf, with the count in ``n_shapes``.

    Non-skewed lines are partitioned by leaf, so their tokens are counted without a further shuffle. Tokens in skewed
    leaves are aggregated across all tasks and the counts joined back. Both paths produce the same counts.
    """

    def explode_token_hashes(df: DataFrame) -> DataFrame:
        tokens = df.select("leaf", "shape", "n_constant", _posexplode_tokens())
        return tokens.withColumn("field", xxhash64("leaf", "position", "token")).drop(
            "token"
        )

    leaf_sizes = masked_lines.groupBy("leaf").count()
    skewed_leaves = StoredPartners.of(
        leaf_sizes.filter(col("count") > MAX_ORDINARY_LEAF).select("leaf"), ["leaf"]
    )
    non_skewed_tokens = explode_token_hashes(
        skewed_leaves.join(masked_lines, "left_anti").repartition("leaf")
    )
    skewed_tokens = explode_token_hashes(skewed_leaves.join(masked_lines, "left_semi"))
    skewed_counts = skewed_tokens.groupBy("field").agg(
        *alias_columns(n_shapes="count(*)")
    )
    return [
        non_skewed_tokens.withColumn(
            "n_shapes", expr("count(*) OVER (PARTITION BY field, leaf)")
        ).filter("n_shapes > 1"),
        join_per_key(skewed_tokens, skewed_counts.filter("n_shapes > 1"), ["field"]),
    ]


def _build_templates(shared_fields: DataFrame) -> DataFrame:
    return (
        shared_fields.groupBy("leaf", "shape", "n_constant")
        .agg(
            *alias_columns(
                commonest="sort_array(collect_list(struct(-n_shapes AS rarity, position, field))).field"
            )
        )
        .filter("size(commonest) >= n_constant")
        .select(
            "leaf",
            "shape",
            *alias_columns(
                template="xxhash64(sort_array(slice(commonest, 1, n_constant)))"
            ),
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def concat_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return concat_ws(
            "\n", transform(remaining_indices, lambda index: get(lines, index))
        )

    return bind_once(split(text, "\n"), concat_remaining_lines)
