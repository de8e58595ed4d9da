"""Generate training snippets for the PII tagger.

Labeled texts rarely cover every phone number format, or hard negatives such as dates and amounts.
Snippets are therefore augmented by inserting synthetic values in common formats.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from keyloom.llm.span_tagger import EXAMPLE_CHARS, Span

Example = tuple[str, Sequence[Span]]

# Placeholders: 9 is a digit, O an octet (0-255), W a word and H a run of hexadecimal digits.
_PII_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W@W.org",
        "W99@W.W.net",
        "W_W@W9.de",
        "W.99@W-W.co.uk",
        "W+W@W.io",
    ),
    "ip": ("O.O.O.O",),
    "card": (
        "9" * 16,
        "9" * 15,
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+99999999999",
        "+9-999-999-9999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
    ),
    "ssn": ("999-99-9999",),
}
_NON_PII_TEMPLATES = (
    *(
        "O",
        "9999",
        "999999",
        "99999999",
        "9.9",
        "9.O.O",
        "O,999.99",
        "$O.99",
        "O%",
        "(9999)",
    ),
    *(
        "9999-99-99",
        "99/99/9999",
        "99.99.9999",
        "99:99:99",
        "9999-9999",
        "O-O",
        "+O",
        "O O O",
    ),
    *("HHHH", 'W = "HHH"', "W9", "@W", "W.com", "W.W.org/W", "W-W"),
)
_PUNCTUATION_PAIRS = (
    [("", "")] * 6 + [("", mark) for mark in ".,;!"] + ["()", '""', "<>"]
)
_FILLER = "Please write to us, or call. The number is below."


def generate_training_examples(
    labeled_texts: Sequence[Example], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` snippets: up to 25% near spans and digits, the rest at random offsets."""
    rng = Random(seed)
    labeled_texts = [*labeled_texts, (_FILLER, [])]
    targeted_examples = list(_sample_near_spans_and_digits(labeled_texts, rng))
    examples = rng.sample(targeted_examples, min(len(targeted_examples), count // 4))
    while len(examples) < count:
        text, spans = rng.choice(labeled_texts)
        text, spans = _extract_snippet(
            text, spans, rng.randrange(len(text) + 1) - EXAMPLE_CHARS
        )
        skip_augmentation = spans or rng.random() < 0.08
        examples.append(
            (text, spans) if skip_augmentation else _augment_text(text, rng)
        )
    return examples


def _sample_near_spans_and_digits(
    labeled_texts: Sequence[Example], rng: Random
) -> Iterator[Example]:
    for text, spans in labeled_texts:
        number_spans = [match.span() for match in re.finditer(r"[0-9]\S*", text)]
        for start, end in [*(span[1:] for span in spans), *number_spans]:
            max_offset = max(EXAMPLE_CHARS - (end - start), 0)
            yield _extract_snippet(text, spans, start - rng.randint(0, max_offset))


def _extract_snippet(text: str, spans: Sequence[Span], start: int) -> Example:
    """Extract a snippet at ``start``, trimmed to exclude spans that cross its boundaries."""
    start = max(start, 0)
    end = start + EXAMPLE_CHARS
    start = max(
        [start, *(span_end for _, span_start, span_end in spans if span_start < start)]
    )
    end = min(
        [end, *(span_start for _, span_start, span_end in spans if span_end > end)]
    )
    snippet_spans = [
        (kind, a - start, b - start) for kind, a, b in spans if start <= a < b <= end
    ]
    return text[start:end], snippet_spans


def _augment_text(text: str, rng: Random) -> Example:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "O": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))),
        "H": lambda: f"{rng.getrandbits(32):08x}",
    }
    kind = rng.choice([*_PII_TEMPLATES, "phone", "email", None, None, None])
    template = rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES))
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    value = value.upper() if rng.random() < 0.1 else value
    opening, closing = rng.choice(_PUNCTUATION_PAIRS)
    insert_pos = rng.randint(0, max(EXAMPLE_CHARS - len(value) - 4, 0))
    prefix = f"{text[:insert_pos].rstrip()} {opening}"
    augmented = f"{prefix}{value}{closing} {text[insert_pos:].lstrip()}"[:EXAMPLE_CHARS]
    return augmented, [(kind, len(prefix), len(prefix) + len(value))] if kind else []
