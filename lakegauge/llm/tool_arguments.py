"""Strict parsing, JSON Schema validation and canonical serialization of tool call arguments."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction
from typing import Any
from urllib.parse import unquote

# Arguments nested deeper than this are treated as malformed, to prevent stack overflows downstream.
MAX_NESTING_DEPTH = 100

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "number",
}

# Maps each bound keyword to the types it applies to and the comparison used on the value or its length.
_BOUND_KEYWORDS = {
    "minimum": (("integer", "number"), operator.ge),
    "maximum": (("integer", "number"), operator.le),
    "exclusiveMinimum": (("integer", "number"), operator.gt),
    "exclusiveMaximum": (("integer", "number"), operator.lt),
    "minLength": (("string",), operator.ge),
    "maxLength": (("string",), operator.le),
    "minItems": (("array",), operator.ge),
    "maxItems": (("array",), operator.le),
    "minProperties": (("object",), operator.ge),
    "maxProperties": (("object",), operator.le),
}
_ANNOTATION_KEYWORDS = set(
    "$schema $comment $defs definitions title description default deprecated examples format".split()
)
_COMPOSITION_KEYWORDS = ("allOf", "anyOf", "oneOf")
_SUPPORTED_KEYWORDS = {
    *"$ref not type enum const pattern multipleOf".split(),
    *"items prefixItems uniqueItems properties required additionalProperties".split(),
    *_COMPOSITION_KEYWORDS,
    *_BOUND_KEYWORDS,
}

JsonSchema = Mapping[str, Any] | bool


def canonical_json(value: Any) -> str:
    """Serialize a value as canonical JSON: keys sorted by code point, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parse_arguments(text: str | None) -> Any:
    """Parse JSON text, converting whole numbers to integers. Null or blank text is treated as no arguments.

    Raises ``ValueError`` for invalid JSON, duplicate keys, non-finite numbers, lone surrogates and excessive nesting.
    """
    if not (text or "").strip():
        return {}
    try:
        value = json.loads(
            text,
            object_pairs_hook=_parse_object,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
    except RecursionError as error:
        raise ValueError("the arguments are nested too deeply") from error
    _check_nesting_depth(value, MAX_NESTING_DEPTH)
    canonical_json(value).encode()
    return value


def require_supported_schema(schema: JsonSchema) -> None:
    """Reject a schema with a keyword that ``iter_violations`` would ignore or a ``$ref`` it could not resolve.

    Only local references are supported. They may be recursive, as long as each cycle descends into the value.
    """
    visited, stack = set(), [schema]

    def visit(subschema: JsonSchema, ancestor_ids: frozenset[int]) -> None:
        if id(subschema) in ancestor_ids:
            raise ValueError(
                "a schema refers to itself without descending into the value"
            )
        if isinstance(subschema, bool) or id(subschema) in visited:
            return
        if not isinstance(subschema, Mapping):
            raise ValueError(f"{subschema!r} is not a schema")
        if unsupported := subschema.keys() - _SUPPORTED_KEYWORDS - _ANNOTATION_KEYWORDS:
            raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
        if any(
            type(subschema[bound]) not in (int, float)
            for bound in subschema.keys() & _BOUND_KEYWORDS
        ):
            raise ValueError("a bound must be a number")
        visited.add(id(subschema))
        stack.extend(
            [subschema.get("items", True), subschema.get("additionalProperties", True)]
        )
        stack.extend(
            [
                *subschema.get("prefixItems", ()),
                *subschema.get("properties", {}).values(),
            ]
        )
        branches = (
            branch
            for keyword in _COMPOSITION_KEYWORDS
            for branch in subschema.get(keyword, ())
        )
        for in_place_schema in (
            _resolve_ref(subschema, schema),
            subschema.get("not", True),
            *branches,
        ):
            visit(in_place_schema, ancestor_ids | {id(subschema)})

    while stack:
        visit(stack.pop(), frozenset())


def iter_violations(value: Any, schema: JsonSchema) -> Iterator[str]:
    """Yield the path and keyword of every schema violation in the value."""
    return _iter_violations(value, schema, schema, "$")


def _iter_violations(
    value: Any, schema: JsonSchema, root: JsonSchema, path: str
) -> Iterator[str]:
    if isinstance(schema, bool):
        yield from () if schema else (f"{path} not allowed",)
        return
    yield from (
        f"{path} {keyword}"
        for keyword in sorted(schema)
        if not _satisfies_keyword(value, keyword, schema[keyword], root)
    )
    for in_place_schema in (_resolve_ref(schema, root), *schema.get("allOf", ())):
        yield from _iter_violations(value, in_place_schema, root, path)
    if isinstance(value, dict):
        yield from (
            f"{path}.{name} required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from _iter_violations(
                value[name], property_schema, root, f"{path}.{name}"
            )
    elif isinstance(value, list):
        prefix_schemas = dict(enumerate(schema.get("prefixItems", ())))
        for index, item in enumerate(value):
            yield from _iter_violations(
                item,
                prefix_schemas.get(index, schema.get("items", True)),
                root,
                f"{path}[{index}]",
            )


def _satisfies_keyword(
    value: Any, keyword: str, constraint: Any, root: JsonSchema
) -> bool:
    json_type = _JSON_TYPES.get(type(value), "null")
    if keyword == "type":
        allowed_types = [constraint] if isinstance(constraint, str) else constraint
        return json_type in allowed_types or (
            json_type == "integer" and "number" in allowed_types
        )
    if keyword in ("enum", "const"):
        return _equality_key(value) in map(
            _equality_key, constraint if keyword == "enum" else [constraint]
        )
    if keyword in ("anyOf", "oneOf"):
        n_matches = sum(
            not any(_iter_violations(value, branch, root, "$")) for branch in constraint
        )
        return n_matches == 1 or (n_matches > 1 and keyword == "anyOf")
    if keyword == "not":
        return any(_iter_violations(value, constraint, root, "$"))
    if keyword == "pattern":
        return json_type != "string" or re.search(constraint, value) is not None
    if keyword == "multipleOf":
        # Use the decimal representation: in binary floating point, 0.3 is not a multiple of 0.1.
        return (
            json_type not in ("integer", "number")
            or Fraction(str(value)) % Fraction(str(constraint)) == 0
        )
    if keyword == "uniqueItems":
        return (
            json_type != "array"
            or not constraint
            or len(set(map(_equality_key, value))) == len(value)
        )
    applicable_types, compare = _BOUND_KEYWORDS.get(keyword, ((), None))
    return json_type not in applicable_types or compare(
        value if json_type in ("integer", "number") else len(value), constraint
    )


def _resolve_ref(schema: Mapping[str, Any], root: JsonSchema) -> JsonSchema:
    """Resolve the schema's ``$ref`` against ``root``. Without one, return ``True``, which accepts any value."""
    if "$ref" not in schema:
        return True
    document, *segments = unquote(schema["$ref"]).split("/")
    try:
        target = {"#": root}[document]
        for segment in segments:
            target = target[
                (
                    int(segment)
                    if isinstance(target, list)
                    else segment.replace("~1", "/").replace("~0", "~")
                )
            ]
    except (LookupError, TypeError) as error:
        raise ValueError(f"{schema['$ref']} is no part of this schema") from error
    return target


def _equality_key(value: Any) -> Any:
    """Return a hashable key with JSON equality semantics: 1 equals 1.0, but not true."""
    if isinstance(value, dict):
        return frozenset(zip(value, map(_equality_key, value.values())))
    if isinstance(value, list):
        return tuple(map(_equality_key, value))
    return (bool, value) if isinstance(value, bool) else value


def _parse_object(pairs: list[tuple[str, Any]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _parse_number(text: str) -> int | float:
    if not math.isfinite(number := float(text)):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number


def _check_nesting_depth(value: Any, remaining_depth: int) -> None:
    if isinstance(value, (dict, list)):
        if not remaining_depth:
            raise ValueError("the arguments are nested too deeply")
        for child in value.values() if isinstance(value, dict) else value:
            _check_nesting_depth(child, remaining_depth - 1)
