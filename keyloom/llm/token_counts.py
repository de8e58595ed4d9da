"""Per-section token counts, computed by tokenizing each document once.

Tokenizing sections separately gives counts that don't sum to the document total, because tokens
can cross section boundaries. Instead, each token is mapped to its character span, spans are joined
to the sections they overlap, and an allocation rule handles tokens that overlap multiple sections.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
    zip_with,
)

from keyloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    flag_run_starts,
    to_utf8_bytes,
)
from keyloom.llm.bpe import ENCODING_SLICE_BYTES, Vocabulary
from keyloom.llm.spans import SPANS_SCHEMA, prefix_sums
from keyloom.llm.tasks import (
    PassthroughColumns,
    column,
    map_values,
    pack_passthrough,
    readable,
    unpack_passthrough,
)

# How to allocate a token that overlaps multiple sections: to the one with the largest character
# overlap (ties go to the earlier one), to the first one, or to each in proportion to its overlap.
RULES = ("largest", "first", "proportional")

_COUNTS_SCHEMA = "array<struct<n_tokens: double, n_crossing: long>>"


def split_into_sections(text: str | Column = "text") -> Column:
    """Split a whole text into a ``lead`` section (the first sentence) and ``paragraph`` sections.

    Whitespace belongs to the preceding section. A null or empty text yields one empty lead.
    """
    clean_text = readable(text)
    section_texts = regexp_extract_all(
        clean_text, lit(r"\A[^\n]*?(?:[.!?]\s+|\n\s*|\z)|[^\n]+\s*"), 0
    )
    lengths = transform(section_texts, lambda section_text: F.length(section_text))
    return zip_with(
        lengths,
        prefix_sums(lengths),
        lambda length, end: struct(
            when(length == end, "lead").otherwise("paragraph").alias("kind"),
            (end - length).alias("start"),
            end.alias("end"),
        ),
    )


def count_tokens_by_section(
    documents: DataFrame,
    sections: str | Column,
    vocabulary: Vocabulary,
    rule: str = "largest",
    text: str = "text",
    keep: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Return one row per section: ``section`` (0-based), ``kind``, ``start``, ``end`` and counts.

    ``sections`` is an array of ``(kind, start, end)`` in text order, with offsets in code points.
    ``n_tokens`` is the count allocated to the section by one of the :data:`RULES`, ``n_crossing``
    counts tokens that cross its boundaries, and ``doc_tokens`` is the document total. Tokens that
    overlap no section are unallocated, so counts sum to ``doc_tokens`` if sections cover the text.

    Sections are clipped to the text, and characters in overlapping sections go to the earlier one.
    A null start or end defaults to that of the text, and a null text is treated as empty. A row
    without sections yields one row with only ``doc_tokens``. Input rows are not deduplicated.
    """
    if rule not in RULES:
        raise ValueError(f"The rule must be one of {RULES}, not {rule!r}")
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)
    doc_counts = map_values(
        documents.select(
            pack_passthrough(keep),
            readable(text).alias("text"),
            column(sections).cast(SPANS_SCHEMA).alias("sections"),
        ),
        lambda texts, spans: [
            spans,
            *_assign_tokens_to_sections(broadcast_vocab.value, texts, spans, rule),
        ],
        f"sections {SPANS_SCHEMA}, counts {_COUNTS_SCHEMA}, doc_tokens long",
        ENCODING_SLICE_BYTES,
    )
    section_counts = doc_counts.selectExpr(
        "kept",
        "posexplode_outer(arrays_zip(sections, counts)) AS (section, of)",
        "doc_tokens",
    ).select("kept", "section", "of.sections.*", "of.counts.*", "doc_tokens")
    casts = {} if rule == "proportional" else {"n_tokens": col("n_tokens").cast("long")}
    return unpack_passthrough(section_counts.withColumns(casts))


def token_spans(vocabulary: Vocabulary, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return token starts and ends in the concatenated texts, and each text's token offset.

    Starts and ends are character offsets. A token containing only some bytes of a multi-byte
    character spans that whole character.
    """
    ids, offsets = vocabulary.encode(texts)
    byte_offsets = lengths_to_offsets(
        pc.binary_length(vocabulary.tokens).to_numpy()[ids]
    )
    cumulative_chars = np.cumsum(to_utf8_bytes(texts)[0] & 0xC0 != 0x80, dtype=np.int32)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
        offsets,
    )


def _assign_tokens_to_sections(
    vocabulary: Vocabulary, texts: pa.Array, sections: pa.Array, rule: str
) -> tuple:
    token_starts, token_ends, token_offsets = token_spans(vocabulary, texts)
    sections_per_text = pc.list_value_length(sections).fill_null(0).to_numpy()
    starts, ends = _section_spans(
        texts, pc.list_flatten(sections), lengths_to_segment_ids(sections_per_text)
    )

    # Tokens are sorted by both start and end, so those overlapping a section are contiguous.
    first = np.searchsorted(token_ends, starts, "right")
    last = np.where(ends > starts, np.searchsorted(token_starts, ends), first)
    first_inside = np.clip(np.searchsorted(token_starts, starts), first, last)
    last_inside = np.clip(
        np.searchsorted(token_ends, ends, "right"), first_inside, last
    )

    crossing_counts = np.column_stack(
        [first_inside - first, last - last_inside]
    ).ravel()
    token_idx = concat_ranges(
        np.column_stack([first, last_inside]).ravel(), crossing_counts
    )
    section_idx = lengths_to_segment_ids(crossing_counts) // 2
    overlap = np.minimum(token_ends[token_idx], ends[section_idx])
    overlap -= np.maximum(token_starts[token_idx], starts[section_idx])
    n_allocated = np.bincount(
        section_idx, _overlap_weights(token_idx, overlap, rule), len(starts)
    )
    n_inside = last_inside - first_inside
    counts = pa.StructArray.from_arrays(
        [(n_inside + n_allocated).astype(float), last - first - n_inside],
        ["n_tokens", "n_crossing"],
    )
    return to_list_array(counts, lengths_to_offsets(sections_per_text)), np.diff(
        token_offsets
    )


def _section_spans(texts: pa.Array, sections: pa.Array, text_idx: np.ndarray) -> tuple:
    """Return the sections' character spans in the concatenated texts, clipped to avoid overlaps."""
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    text_starts = offsets[text_idx]
    text_ends = offsets[text_idx + 1]
    starts = text_starts + pc.struct_field(sections, "start").fill_null(0).to_numpy()
    ends = (
        text_starts + pc.struct_field(sections, "end").fill_null(2**31 - 1).to_numpy()
    )
    starts = np.clip(starts, text_starts, text_ends)
    ends = np.clip(ends, text_starts, text_ends)
    max_prev_end = np.maximum.accumulate(
        np.append(0, np.where(ends > starts, ends, 0))
    )[:-1]
    starts = np.maximum(starts, max_prev_end)
    return starts.astype(np.int32), np.maximum(ends, starts).astype(np.int32)


def _overlap_weights(
    token_idx: np.ndarray, overlap: np.ndarray, rule: str
) -> np.ndarray:
    """Return the token fraction allocated to each overlap. Inputs must be in section order."""
    if rule == "proportional":
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    order = np.lexsort((-overlap, token_idx) if rule == "largest" else (token_idx,))
    weights = np.zeros(len(token_idx))
    weights[order[flag_run_starts(token_idx[order])]] = 1
    return weights
