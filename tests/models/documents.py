"""Helpers for handling JSON values as Python objects without losing numeric precision."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

MALFORMED = object()


def _reject_json_constant(constant):
    raise ValueError(constant)


def load(source):
    """Parse a JSON string, returning ``MALFORMED`` if parsing fails."""
    try:
        return json.loads(
            source, parse_float=Decimal, parse_constant=_reject_json_constant
        )
    except (TypeError, ValueError):
        return MALFORMED


def as_object(value):
    return value if isinstance(value, dict) else {}


def as_array(value):
    return value if isinstance(value, list) else []


def get_object_elements(value):
    return [element for element in as_array(value) if isinstance(element, dict)]


def body(row):
    """Parse a row's payload, returning an empty dict if it is not a JSON object."""
    return as_object(load(row["json"] if "json" in row else row["res_text_vc"]))


def decoded(value):
    return load(value) if isinstance(value, str) else value


def at(value, *keys):
    for key in keys:
        value = as_object(value).get(key)
    return value


def kind(value):
    if value is MALFORMED:
        return "malformed"
    names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return names.get(type(value), "number")


def compact(value):
    if isinstance(value, dict):
        members = (f"{compact(key)}:{compact(value[key])}" for key in sorted(value))
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, Decimal):
        fixed_point = format(value, "f") if value else "0"
        return (
            fixed_point.rstrip("0").rstrip(".") if "." in fixed_point else fixed_point
        )
    return json.dumps(value, ensure_ascii=False)


def text(value, *keys):
    value = at(value, *keys)
    return value if value is None or isinstance(value, str) else compact(value)


def pointer(path):
    return "".join(
        "/" + str(segment).replace("~", "~0").replace("/", "~1") for segment in path
    )


def walk_nodes(value, path=()):
    """Recursively yield ``(path, value)`` for each object member, without traversing arrays."""
    for key, member in as_object(value).items():
        yield (*path, key), member
        yield from walk_nodes(member, (*path, key))


def leaves(value):
    return {
        path: node for path, node in walk_nodes(value) if not isinstance(node, dict)
    }


def walk_scalars(value, path=()):
    if isinstance(value, (dict, list)):
        for segment, member in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from walk_scalars(member, (*path, segment))
    else:
        yield path, value


def all_values(value, path=()):
    """Yield ``(path, value)`` for every nested value, using ``*`` in place of array indices."""
    for segment, member in [
        *as_object(value).items(),
        *(("*", item) for item in as_array(value)),
    ]:
        yield (*path, segment), member
        yield from all_values(member, (*path, segment))


def pivot_keyed_array(elements, name_field, prefix):
    return {
        f"{prefix}.{text(element, name_field) or ''}.{attribute}": value
        for element in get_object_elements(elements)
        for attribute, value in element.items()
        if attribute != name_field
    }


def parse_utc_timestamp(source):
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[-+]\d\d(:?\d\d)?)"
    if source is None or not re.fullmatch(pattern, source, re.ASCII):
        return None
    try:
        return (
            datetime.fromisoformat(source).astimezone(timezone.utc).replace(tzinfo=None)
        )
    except ValueError:
        return None


def reading(value):
    is_numeric_string = isinstance(value, str) and re.fullmatch(
        r" *-?[0-9]+(\.[0-9]+)? *", value
    )
    return float(value) if is_numeric_string or kind(value) == "number" else None


def nulls_first_key(*values):
    return tuple((value is not None, value) for value in values)


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def group_by_non_null_key(items, key):
    return {k: group for k, group in group_by_key(items, key).items() if k is not None}


def get_distinct_keys(objects):
    return sorted({key for obj in objects for key in obj})


def resolve_column_names(requested_names, envelope_columns):
    names = []
    for name in requested_names:
        base = f"json.{name}" if name.lower() in envelope_columns else name
        used = {existing.lower() for existing in names}
        candidates = [
            base,
            *(f"{base}~{suffix}" for suffix in range(2, len(requested_names) + 2)),
        ]
        names.append(
            next(candidate for candidate in candidates if candidate.lower() not in used)
        )
    return names


def build_wide_view(rows, extractors, envelope_columns):
    """Return column names and per-row values. Each extractor maps a row to ``{name: value}``.

    A key may also be a tuple starting with the name, to distinguish columns whose names collide.
    """
    extracted = [[extract(row) for row in rows] for extract in extractors]
    columns = [
        (per_row, name) for per_row in extracted for name in get_distinct_keys(per_row)
    ]
    names = resolve_column_names(
        [n if isinstance(n, str) else n[0] for _, n in columns], envelope_columns
    )
    return names, [
        [text(per_row[i], name) for per_row, name in columns] for i in range(len(rows))
    ]


def filled(names, values):
    cells = [
        (i + 1, names[i], value) for i, value in enumerate(values) if value is not None
    ]
    return cells or [(0, None, None)]
