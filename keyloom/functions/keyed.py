"""Keyed arrays: arrays of objects in which one attribute names each element.

Keyed arrays are passed as Spark arrays of maps. A missing name defaults to an empty string, and
null elements are skipped.
"""

from __future__ import annotations

from keyloom.functions.quoting import let, literal
from keyloom.functions.variants import Json


def element_name(element: str, name_field: str) -> str:
    """Return SQL for an element's name, defaulting to an empty string."""
    return f"coalesce(CAST({element}[{literal(name_field)}] AS string), '')"


def keyed_entries(objects: str, name_field: str, prefix: str) -> str:
    """Build a ``(key, value)`` entry per non-name attribute, keyed ``<prefix>.<name>.<attribute>``.

    Duplicate keys are preserved; use :func:`entries_to_map` to deduplicate the result into a map.
    """
    name = element_name("_object", name_field)
    entry = f"struct(concat({literal(prefix + '.')}, {name}, '.', _pair.key) AS key, _pair.value)"
    attributes = (
        f"filter(map_entries(_object), _pair -> _pair.key != {literal(name_field)})"
    )
    entries = f"transform({attributes}, _pair -> {entry})"
    return f"flatten(transform(array_compact({objects}), _object -> {entries}))"


def keyed_object(objects: str, name_field: str) -> Json:
    """Convert a keyed array to a JSON object that maps each name to its element.

    Elements with the same name are merged, keeping the last value of each attribute.
    """
    matches = "filter(_objects, (_object, _i) -> _names[_i] = _name)"
    merged = entries_to_map(
        f"flatten(transform({matches}, _object -> map_entries(_object)))"
    )
    by_name = (
        "if(size(_distinct) = size(_names), map_from_arrays(_names, _objects),"
        f" map_from_arrays(_distinct, transform(_distinct, _name -> {merged})))"
    )
    names = f"transform(_objects, _object -> {element_name('_object', name_field)})"
    by_name = let("_names", names, let("_distinct", "array_distinct(_names)", by_name))
    return Json(
        f"to_variant_object({let('_objects', f'array_compact({objects})', by_name)})"
    )


def entries_to_map(entries: str) -> str:
    """Convert an array of ``(key, value)`` to a map, keeping the last entry for each key."""
    sorted_keys = "sort_array(transform(_entries, (_entry, _at) -> struct(_entry.key, _at AS at)))"
    last_per_key = (
        "filter(_slots, (_slot, _i) -> NOT _slot.key <=> get(_slots, _i + 1).key)"
    )
    deduped = let(
        "_slots", sorted_keys, f"transform({last_per_key}, _slot -> _entries[_slot.at])"
    )
    keys_unique = "size(array_distinct(_entries.key)) = size(_entries)"
    return let(
        "_entries", entries, f"map_from_entries(if({keys_unique}, _entries, {deduped}))"
    )


def entries_to_object(entries: str) -> Json:
    """Convert an array of ``(key, value)`` to a JSON object, keeping the last entry per key."""
    return Json(f"to_variant_object({entries_to_map(entries)})")


def flag_first_occurrences(items: str) -> str:
    """Sort an array into ``(item, is_first)`` structs, flagging each item's first occurrence.

    Counting the flags gives per-document distinct counts without shuffling document IDs.
    """
    flagged = (
        "struct(_item AS item, _i = 0 OR NOT _item <=> _sorted[_i - 1] AS is_first)"
    )
    return let(
        "_sorted",
        f"sort_array({items})",
        f"transform(_sorted, (_item, _i) -> {flagged})",
    )
