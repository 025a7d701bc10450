"""CSV line splitting and strict field casting.

Fields are comma-separated. A field that starts with a quote is quoted, embedded quotes are escaped by doubling, and an
unclosed quote extends to the end of the line. ``from_csv`` is not used because it cannot report a line's field count
and misparses a line truncated right after an opening quote.

The functions take and return SQL expression strings, so that a wide record is planned in one call.
"""

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'

# Patterns for valid values, from the narrowest type to the widest. A plain cast is far more lenient: it trims
# whitespace, and accepts '1e3' and 'NaN' as numbers and '2025' as a date. Integers with too many digits are
# also rejected here, because a failed cast is a hundred times slower than a failed regex match.
VALUE_PATTERNS = {
    "int": "-?0*[0-9]{1,10}",
    "bigint": "-?0*[0-9]{1,19}",
    "double": "-?[0-9]+([.][0-9]+)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def is_blank(line: str) -> str:
    """Check whether a line is empty or contains only spaces."""
    return f"(trim({line}) = '')"


def split_raw_fields(line: str) -> str:
    """Split a line into an array of fields, preserving their quotes."""
    pattern = f""",("{_QUOTED_TEXT_PATTERN}"?|[^,]*)"""
    return f"""if(contains({line}, '"'), regexp_extract_all(',' || {line}, '{pattern}', 1), split({line}, ','))"""


def unquote_field(raw_field: str) -> str:
    """Unquote and unescape a raw field. Empty fields become null."""
    inner_text = f"""regexp_extract({raw_field}, '^"({_QUOTED_TEXT_PATTERN})', 1)"""
    return f"""CASE WHEN {raw_field} IN ('', '"', '""') THEN NULL
                    WHEN startswith({raw_field}, '"') THEN replace({inner_text}, '""', '"')
                    ELSE {raw_field} END"""


def try_cast_field(field: str, data_type: str) -> str:
    """Cast a field to ``data_type``. Malformed values become null."""
    if data_type == "string":
        return field
    cast_expr = f"try_cast({field} AS {data_type})"
    if data_type not in VALUE_PATTERNS:
        return cast_expr
    return rf"if({field} RLIKE r'\A{VALUE_PATTERNS[data_type]}\z', {cast_expr}, NULL)"
