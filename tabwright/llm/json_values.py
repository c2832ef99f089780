"""Strict JSON parsing, canonical serialisation, and validation against a core subset of JSON Schema."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping
from typing import Any

JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Constraint keyword -> (JSON type it applies to, predicate that checks a value against the constraint).
LIMIT_VALIDATORS = {
    "minimum": ("number", lambda value, limit: value >= limit),
    "maximum": ("number", lambda value, limit: value <= limit),
    "exclusiveMinimum": ("number", lambda value, limit: value > limit),
    "exclusiveMaximum": ("number", lambda value, limit: value < limit),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
OTHER_KEYWORDS = frozenset(
    "type enum const required properties additionalProperties items anyOf "
    "$schema title description default examples format".split()
)


def parse_json(text: str) -> Any:
    """Parse strict JSON, normalising whole numbers such as ``1.0`` to ``int``. Raises ``ValueError`` if invalid."""
    try:
        value = json.loads(
            text,
            parse_float=_parse_number,
            parse_constant=_parse_number,
            object_pairs_hook=_build_object,
        )
        to_canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("JSON is nested too deeply") from error
    return value


def to_canonical_json(value: Any) -> str:
    """Serialise to canonical JSON: keys sorted by code point, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def check_schema_supported(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` if the schema uses a keyword that ``iter_schema_violations`` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - LIMIT_VALIDATORS.keys() - OTHER_KEYWORDS:
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [
        schema[keyword]
        for keyword in ("items", "additionalProperties")
        if keyword in schema
    ]
    for subschema in (
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        check_schema_supported(subschema)


def iter_schema_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield a message with the JSON path and failing keyword for each schema violation."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path}: not allowed"]
        return
    types = schema.get("type", list(JSON_TYPES))
    if not any(
        type(value) in JSON_TYPES[type_name]
        for type_name in ([types] if isinstance(types, str) else types)
    ):
        yield f"{path}: type"
    if "enum" in schema and not any(
        _json_equal(value, option) for option in schema["enum"]
    ):
        yield f"{path}: enum"
    if "const" in schema and not _json_equal(value, schema["const"]):
        yield f"{path}: const"
    if "anyOf" in schema and all(
        any(iter_schema_violations(value, option)) for option in schema["anyOf"]
    ):
        yield f"{path}: anyOf"
    for keyword, (type_name, is_valid) in LIMIT_VALIDATORS.items():
        if (
            keyword in schema
            and type(value) in JSON_TYPES[type_name]
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_schema_violations(value[name], subschema, f"{path}.{name}")


def _json_equal(left: Any, right: Any) -> bool:
    return left == right and isinstance(left, bool) == isinstance(right, bool)


def _parse_number(text: str) -> int | float:
    if not math.isfinite(number := float(text)):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() else number


def _build_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("An object has the same key twice")
    return members
