"""Strict JSON parsing on top of ``try_parse_json``.

This module works around three limitations of the built-in. It stops after the first complete value,
so ``[1] see note`` would be accepted as JSON. It parses ``1.25E7`` as a double, which unlike other
numbers would serialize in scientific notation. It also rejects long strings and deep nesting.
"""

from __future__ import annotations

import json
import re

from keyloom.functions.numbers import (
    LONG_NUMBER_MARKER,
    unquote_marked_numbers,
    record_to_unmarked_json,
    preserve_number_precision,
)
from keyloom.functions.quoting import let, literal
from keyloom.functions.variants import FIRST, Json

# Spark builds and serializes variants recursively, and limits their size to 128 MB.
MAX_DEPTH = 2000
_MAX_BYTES = 100 * 2**20

_SERIALIZED_DOUBLE_PATTERN = r"\.(?:0\b|\d+E)|Infinity"
_RELAXED_PARSER_OPTIONS = (
    f"map('maxStringLen', '{2**30}', 'maxNumLen', '{2**30}', 'maxNestingDepth', '{MAX_DEPTH + 1}',"
    " 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse(text: str) -> Json:
    """Parse the SQL expression ``text`` as JSON. Null or malformed input yields SQL null.

    Numbers with more than 38 digits are stored as strings to avoid precision loss.
    """
    return parse_structure(preserve_number_precision(text))


def parse_structure(text: str) -> Json:
    """Parse JSON faster than :func:`parse`, for callers that don't serialize its numbers.

    The text is wrapped in an array, followed by its own hash as a sentinel. The hash is parsed as
    the second element only if the text is exactly one value.
    """
    if not re.fullmatch(r"`?\w+`?", text):
        return Json(let("_json", text, parse_structure("_json").root), (FIRST,))
    wrapped = f"concat('[', {text}, ',', string(xxhash64({text})), ']')"
    fallback = f"from_json({wrapped}, 'variant', {_RELAXED_PARSER_OPTIONS})"
    parsed = f"coalesce(try_parse_json({wrapped}), {fallback})"
    is_single_value = f"try_variant_get(_wrapped, '$[1]', 'bigint') = xxhash64({text})"
    return Json(
        let("_wrapped", parsed, f"if({is_single_value}, _wrapped, NULL)"), (FIRST,)
    )


def canonicalize(text: str) -> str:
    """Return SQL for ``text`` as compact JSON with sorted keys and plain decimals of any length."""
    return unquote_marked_numbers(
        parse_structure(preserve_number_precision(text, marked=True)).compact()
    )


def parse_as(text: str, data_type: str) -> str:
    """Like ``parse(text).cast(data_type)``, but faster when reading a small part of the document.

    Scanning a payload for exponents costs as much as parsing it, so only rows whose result appears
    to contain a double are scanned.
    """
    may_contain_double = (
        f"CAST(_part AS string) RLIKE {literal(_SERIALIZED_DOUBLE_PATTERN)}"
    )
    has_marker = f"contains(CAST(_exact AS string), '{LONG_NUMBER_MARKER}')"
    unmarked = (
        parse_structure(record_to_unmarked_json("struct(_exact AS it)"))
        .child("it")
        .cast(data_type)
    )
    exact = parse_structure(preserve_number_precision(text, marked=True)).cast(
        data_type
    )
    reparsed = let("_exact", exact, f"if({has_marker}, {unmarked}, _exact)")
    return let(
        "_part",
        parse_structure(text).cast(data_type),
        f"if({may_contain_double}, {reparsed}, _part)",
    )


def may_show_double(text: str) -> bool:
    """Return whether text read with :func:`parse_structure` could differ with :func:`parse`."""
    return re.search(_SERIALIZED_DOUBLE_PATTERN, text) is not None


def parse_embedded(value: Json) -> Json:
    """Decode one level of string-encoded JSON. Non-string values pass through unchanged."""
    return Json(let("_text", value.text(), parse("_text").root), (FIRST,))


def parse_embedded_elements(array: Json, element_type: str) -> str:
    """Return SQL that parses the elements of an array, each of which may be string-encoded JSON."""
    return f"transform({array.elements('string')}, _text -> {parse('_text').cast(element_type)})"


def diagnose_payload(text: str) -> str:
    """Return SQL for the reason a payload can't be flattened, or null for objects and null input.

    The reason is the JSON type of a non-object payload, ``too_large`` for an object that exceeds
    Spark's limits, or ``malformed``.
    """
    payload = Json("_payload", (FIRST,))
    parse_error = f"if({_is_too_large(text)}, 'too_large', 'malformed')"
    is_valid = f"{text} IS NULL OR {payload.is_object()}"
    problem = f"if({is_valid}, NULL, coalesce({payload.kind()}, {parse_error}))"
    return let(payload.root, parse_structure(text).root, problem)


def may_contain_text(text: str, value: str) -> str:
    """Build a substring prefilter matching every document with a key or field equal to ``value``.

    This lets a filter on a JSON field skip parsing most of the rows it would discard.
    """
    if value in ("true", "false") or value[:1] in "-0123456789[{":
        return "true"
    json_string = json.dumps(value, ensure_ascii=False)
    substrings = [json_string, "\\u00" if max(value) <= "\xff" else "\\u"]
    if "/" in value:
        substrings.append("\\/")
    # Java's regex engine skips ahead on literal patterns, which makes RLIKE faster than `contains`.
    return (
        "("
        + " OR ".join(f"{text} RLIKE {literal(re.escape(s))}" for s in substrings)
        + ")"
    )


def _is_too_large(text: str) -> str:
    """Return SQL that tests if unparsable text looks like a complete object over the limits."""
    non_bracket_pattern = literal(r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"{}\[\]]++')
    brackets = f"split(regexp_replace({text}, {non_bracket_pattern}, ''), '')"
    next_depth = "_depth[0] + if(_bracket IN ('{', '['), 1, -1)"
    is_too_deep = (
        f"aggregate({brackets}, array(0, 0),"
        f" (_depth, _bracket) -> array({next_depth}, array_max(_depth)),"
        f" _depth -> _depth[0] = 0 AND _depth[1] > {MAX_DEPTH})"
    )
    has_outer_braces = f"{text} RLIKE {literal(r'(?s)^\s*\{.*\}\s*\z')}"
    return (
        f"{has_outer_braces} AND (octet_length({text}) > {_MAX_BYTES} OR {is_too_deep})"
    )
