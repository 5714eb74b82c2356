"""Parse, validate and topologically sort the tool calls in a single message."""

import heapq
import json
import math
import operator
import re
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import chain, repeat
from typing import Any, NamedTuple

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each JSON Schema constraint keyword to the type it applies to and its validation predicate.
_BOUND_CHECKS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "multipleOf": (
        "number",
        lambda number, divisor: Fraction(str(number)) % Fraction(str(divisor)) == 0,
    ),
    "minLength": ("string", lambda text, limit: len(text) >= limit),
    "maxLength": ("string", lambda text, limit: len(text) <= limit),
    "pattern": ("string", lambda text, pattern: re.search(pattern, text)),
    "minItems": ("array", lambda items, limit: len(items) >= limit),
    "maxItems": ("array", lambda items, limit: len(items) <= limit),
    "uniqueItems": (
        "array",
        lambda items, unique: not unique
        or len(set(map(canonical_json, items))) == len(items),
    ),
    "minProperties": ("object", lambda obj, limit: len(obj) >= limit),
    "maxProperties": ("object", lambda obj, limit: len(obj) <= limit),
    "required": ("object", lambda obj, names: obj.keys() >= set(names)),
}


class ValidatedCall(NamedTuple):
    """A tool call's canonical JSON, cross-message dependencies (``needs``) and validation errors (``problems``)."""

    id: str | None
    name: str | None
    json: str
    needs: list[str]
    problems: list[str]


def canonical_json(value: Any) -> str:
    """Serialize to compact JSON with keys sorted by code point and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def _parse_number(literal: str) -> int | float:
    number = float(literal)
    return (
        int(number)
        if math.isfinite(number) and number.is_integer() and abs(number) < 2**53
        else number
    )


def _parse_object(pairs: list[tuple[str, Any]]) -> dict:
    if len(obj := dict(pairs)) < len(pairs):
        raise ValueError("An object has a name twice")
    return obj


def _parse_json(text: str) -> Any:
    """Parse JSON, rejecting duplicate keys and normalizing numbers so equal values serialize identically."""
    return json.loads(text, parse_float=_parse_number, object_pairs_hook=_parse_object)


def get_referenced_call_id(value: Any) -> str | None:
    """Return the call ID from a ``{"$ref": <call id>}`` result reference, or None for any other value."""
    is_reference = (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$ref"), str)
    )
    return value["$ref"] if is_reference else None


def _iter_call_references(value: Any) -> Iterator[str]:
    if get_referenced_call_id(value) is not None:
        yield value["$ref"]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _iter_call_references(child)


def _resolve_schema_ref(root: Mapping, pointer: str) -> Mapping | bool:
    """Resolve a local ``$ref`` such as ``#/$defs/address`` against a tool's root schema."""
    document, *segments = pointer.split("/")
    if document != "#":
        raise LookupError(
            f"A tool's schema can only refer to its own parts, not to {pointer}"
        )
    for segment in segments:
        root = root[
            (
                int(segment)
                if isinstance(root, list)
                else segment.replace("~1", "/").replace("~0", "~")
            )
        ]
    return root


def _satisfies_direct_constraints(value: Any, schema: Mapping) -> bool:
    """Check a value against the schema's own ``type``, ``const``, ``enum`` and ``_BOUND_CHECKS`` keywords."""
    types = schema.get("type", _JSON_TYPES)
    if not any(
        type(value) in _JSON_TYPES[json_type]
        for json_type in ([types] if isinstance(types, str) else types)
    ):
        return False
    for keyword in schema.keys() & _BOUND_CHECKS.keys():
        json_type, predicate = _BOUND_CHECKS[keyword]
        if type(value) in _JSON_TYPES[json_type] and not predicate(
            value, schema[keyword]
        ):
            return False
    allowed = [schema["const"]] if "const" in schema else schema.get("enum")
    return allowed is None or canonical_json(value) in map(
        canonical_json, _parse_json(json.dumps(allowed))
    )


def _iter_subschema_checks(
    value: Any, schema: Mapping, root: Mapping
) -> Iterator[tuple[Any, Mapping | bool]]:
    """Yield the ``(instance, subschema)`` pairs to validate for a value and its direct children."""
    yield from ((value, subschema) for subschema in schema.get("allOf", ()))
    if "$ref" in schema:
        yield value, _resolve_schema_ref(root, schema["$ref"])
    if isinstance(value, list):
        yield from zip(
            value,
            chain(schema.get("prefixItems", ()), repeat(schema.get("items", True))),
        )
    elif isinstance(value, dict):
        properties = schema.get("properties", {})
        pattern_properties = schema.get("patternProperties", {})
        for name, child in value.items():
            subschemas = [
                subschema
                for pattern, subschema in pattern_properties.items()
                if re.search(pattern, name)
            ]
            subschemas += [properties[name]] if name in properties else []
            yield from (
                (child, subschema)
                for subschema in subschemas
                or [schema.get("additionalProperties", True)]
            )


def conforms_to_schema(
    value: Any, schema: Mapping | bool, root: Mapping | None = None
) -> bool:
    """Return whether a value is valid against a JSON Schema, which may be a subschema of ``root``.

    Results of other calls are unknown at validation time, so a call reference is accepted wherever a value
    is allowed. A value containing one is never rejected for matching ``not`` or multiple ``oneOf`` branches.
    Annotations and conditional keywords (``if``, ``contains``, ``dependent*``, ``unevaluated*``) are ignored.
    """
    if isinstance(schema, bool):
        return schema
    if get_referenced_call_id(value) is not None:
        return True
    root = root or schema

    def count_matches(subschemas: Sequence[Mapping | bool]) -> int:
        return sum(
            conforms_to_schema(value, subschema, root) for subschema in subschemas
        )

    n_any_of, n_one_of = (
        count_matches(schema[keyword]) if keyword in schema else 1
        for keyword in ("anyOf", "oneOf")
    )
    if not (n_any_of and n_one_of and _satisfies_direct_constraints(value, schema)):
        return False
    if (
        n_one_of > 1 or conforms_to_schema(value, schema.get("not", False), root)
    ) and next(_iter_call_references(value), None) is None:
        return False
    return all(
        conforms_to_schema(instance, subschema, root)
        for instance, subschema in _iter_subschema_checks(value, schema, root)
    )


def _validate_call(call: Mapping, tools: Mapping[str, Mapping]) -> ValidatedCall:
    call_id = call.get("id")
    name = call.get("name")
    raw_arguments = call.get("arguments")
    errors = ["call_without_id"] * (call_id is None) + ["unknown_tool"] * (
        name not in tools
    )
    try:
        arguments = _parse_json(raw_arguments or "{}")
        # Reject values the parser accepts but UTF-8 JSON cannot represent: NaN and lone surrogates.
        canonical_json(arguments).encode()
        dependencies = sorted(set(_iter_call_references(arguments)))
        if not conforms_to_schema(arguments, tools.get(name, True)):
            errors.append("invalid_arguments")
    except (ValueError, RecursionError):
        arguments, dependencies = raw_arguments, []
        errors.append("malformed_arguments")
    serialized = canonical_json({"id": call_id, "name": name, "arguments": arguments})
    return ValidatedCall(call_id, name, serialized, dependencies, errors)


def validate_and_sort_calls(
    calls: Sequence[Mapping | None], tools: Mapping[str, Mapping]
) -> list[ValidatedCall]:
    """Validate the calls and sort them topologically by dependency, breaking ties by input order.

    Calls in or downstream of a cycle are placed last and flagged ``dependency_cycle``. A duplicate ID
    resolves to its first occurrence.
    """
    validated = [_validate_call(call or {}, tools) for call in calls]
    index_by_id = {
        call.id: index for index, call in reversed(list(enumerate(validated)))
    }
    dependents = [[] for _ in validated]
    in_degree = [0] * len(validated)
    for index, call in enumerate(validated):
        for dep_id in index_by_id.keys() & call.needs:
            dependents[index_by_id[dep_id]].append(index)
            in_degree[index] += 1
    order = []
    ready = [index for index, degree in enumerate(in_degree) if not degree]
    while ready:
        order.append(heapq.heappop(ready))
        for index in dependents[order[-1]]:
            in_degree[index] -= 1
            if not in_degree[index]:
                heapq.heappush(ready, index)
    for index, degree in enumerate(in_degree):
        if degree:
            order.append(index)
            validated[index].problems.append("dependency_cycle")
    return [
        validated[i]._replace(
            needs=[dep for dep in validated[i].needs if dep not in index_by_id]
        )
        for i in order
    ]
