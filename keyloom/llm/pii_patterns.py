"""High-precision regex patterns for PII detection."""

from __future__ import annotations

import regex

from keyloom.llm.span_tagger import Span

# (*SKIP) and the lookbehind do not affect the matches; they stop the search from restarting inside
# a long run. Neither may start a pattern, or that pattern would be tried at every character.
_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_COMPILED_PATTERNS = {
    kind: regex.compile(pattern) for kind, pattern in _PATTERNS.items()
}
_NON_DIGIT_PATTERN = regex.compile("[^0-9]+")

PII_KINDS = tuple(_PATTERNS)
# Every match of every pattern contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def pattern_spans(text: str, check_luhn: bool = True) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches if valid, sorted by kind and start."""
    return [
        (kind, *match.span())
        for kind, pattern in _COMPILED_PATTERNS.items()
        for match in pattern.finditer(text)
        if _is_valid(kind, match[0], check_luhn)
    ]


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return _NON_DIGIT_PATTERN.sub("", text)


def _is_valid(kind: str, matched_text: str, check_luhn: bool) -> bool:
    digits = extract_digits(matched_text)
    match kind:
        case "ip":
            octets = (octet.lstrip("0") for octet in matched_text.split("."))
            return all((len(octet), octet) <= (3, "255") for octet in octets)
        case "card":
            return 16 <= len(digits) <= 19 and (not check_luhn or _passes_luhn(digits))
        case "phone":
            return 8 <= len(digits) <= 15
    return True


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
