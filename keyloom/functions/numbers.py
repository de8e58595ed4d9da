"""Rewrite numbers in JSON text so that Spark preserves precision and avoids scientific notation.

Spark parses a number as a double if it has an exponent or more than 38 digits. Expanding the
exponent turns most of these into exact decimals. The few that exceed the maximum decimal precision
are quoted, and can be marked so that the quotes can be removed after serialization.
"""

from __future__ import annotations

import re

from keyloom.functions.quoting import let, literal

# A Unicode noncharacter, reserved for internal use by applications.
LONG_NUMBER_MARKER = "\ufdd0"

_MAX_DECIMAL_PRECISION = 38

_FIRST_DIGIT = r'\d(?<![\w."]\d)'
_EXPONENT = r"[\d.]*+[eE][-+]?\d++\s*+(?:[,}\]]|\z)"
_PRECISION_RISK_PATTERN = literal(
    rf"{_FIRST_DIGIT}(?:[\d.]{{{_MAX_DECIMAL_PRECISION}}}|{_EXPONENT})"
)
_JSON_TOKEN_PATTERN = literal(
    r'(?s)"(?:[^"\\]++|\\.)*+"?|[-+.\deE]++(?:\s*+:)?|[^-+.\deE"]++'
)
_MANTISSA = r"^(-?)(0|[1-9]\d*)(?:\.(\d+))?"
_NUMBER_PATTERN = literal(rf"{_MANTISSA}(?:[eE]([-+]?)0*(\d{{1,5}}))?\z")
# Expanding such a number would take more than 100 KB, so it keeps its original notation.
_LARGE_EXPONENT_PATTERN = literal(rf"{_MANTISSA}[eE][-+]?\d+\z")


def preserve_number_precision(text: str, marked: bool = False) -> str:
    """Return SQL that rewrites numbers in ``text`` as plain decimals, quoting oversized ones."""
    sign, integer_part, fraction, exponent_sign, exponent = (
        f"_number[{i}]" for i in range(5)
    )
    shift = f"int(concat({exponent_sign}, '0', {exponent}))"
    padding = f"repeat('0', abs({shift}) + 1)"
    digits = f"concat({padding}, {integer_part}, {fraction}, {padding})"
    shifted = f"overlay({digits}, '.', abs({shift}) + 2 + length({integer_part}) + {shift}, 0)"
    trimmed = (
        f"regexp_replace({shifted}, {literal(r'^0+(?=\d)|\.0++\z|(?<!0)0++\z')}, '')"
    )
    plain_decimal = let(
        "_number",
        f"split(regexp_replace(_token, {_NUMBER_PATTERN}, '$1 $2 $3 $4 $5'), ' ')",
        f"concat({sign}, {trimmed})",
    )
    overflow_pattern = literal(
        rf"^-?(?:0\.)?+(?:\d\.?){{{_MAX_DECIMAL_PRECISION + 1}}}.*"
    )
    quoted = literal(f'"{LONG_NUMBER_MARKER}$0"' if marked else '"$0"')
    rewritten_token = (
        f"if(_token RLIKE {_NUMBER_PATTERN}, regexp_replace({plain_decimal}, {overflow_pattern}, {quoted}),"
        f" regexp_replace(_token, {_LARGE_EXPONENT_PATTERN}, {quoted}))"
    )
    tokens = f"regexp_extract_all({text}, {_JSON_TOKEN_PATTERN}, 0)"
    rewritten_text = f"array_join(transform({tokens}, _token -> {rewritten_token}), '')"
    return f"if({text} RLIKE {_PRECISION_RISK_PATTERN}, {rewritten_text}, {text})"


def unquote_marked_numbers(json_text: str, quote: str = '"') -> str:
    """Return SQL that strips the quotes and marker from each marked number in JSON text."""
    marked_pattern = (
        f"{re.escape(quote)}{LONG_NUMBER_MARKER}([-+.0-9eE]+){re.escape(quote)}"
    )
    return f"regexp_replace({json_text}, {literal(marked_pattern)}, '$1')"


def record_to_unmarked_json(record: str) -> str:
    """Return SQL for a struct as JSON, with markers removed from its strings and embedded JSON."""
    json_text = unquote_marked_numbers(f"to_json({record})", quote='\\"')
    return f"regexp_replace({json_text}, '(?<=\"){LONG_NUMBER_MARKER}(?=-?[0-9])', '')"
