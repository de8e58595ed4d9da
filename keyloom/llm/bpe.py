"""Byte-level BPE encoding by forced-boundary splitting, and decoding.

Two adjacent bytes can only be merged if some vocabulary token contains that byte pair, so text can
be split at any other pair without changing its token IDs. Combined with pre-tokenization, this
yields short, highly repetitive fragments. Each distinct fragment missing from the task's cache is
encoded once, independently, and the resulting IDs are concatenated.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import Model

from keyloom.llm.arrays import (
    to_binary_array,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    to_utf8_bytes,
)
from keyloom.llm.pretokens import find_pretoken_boundaries
from keyloom.llm.tasks import (
    PassthroughColumns,
    column,
    select_passthrough_and_text,
    map_values,
    pack_passthrough,
    unpack_passthrough,
)

DEFAULT_FILE = "byte_bpe_50k.json"
# Larger slices benefit more from fragment deduplication.
ENCODING_SLICE_BYTES = 4 * 2**20
_FRAGMENT_CACHE_BYTES = 3 * 2**20

# Vectorized encoding applies one merge per fragment per pass, so it only suits short fragments.
_MAX_VECTORIZED_LENGTH = 48
_FRAGMENT_BATCH_SIZE = 2**14
_NO_MERGE = 2**30
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

# Vocabulary files store bytes as printable characters; non-printable bytes map to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REMAPPED_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_UNICODE = [
    chr(0x100 + _REMAPPED_BYTES.index(byte) if byte in _REMAPPED_BYTES else byte)
    for byte in range(256)
]


@dataclass(frozen=True, eq=False)
class MergeRanks:
    """A static hash table mapping token ID pairs to their merge rank.

    Collisions are resolved by linear probing.
    """

    pairs: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, pairs: list[int]) -> MergeRanks:
        """Build the table from merge pairs packed as ``left << 32 | right``, in rank order."""
        table = cls(
            np.array([*pairs, -1]),
            np.full(8 << len(pairs).bit_length(), _NO_MERGE, "i4"),
        )
        for rank, slot in enumerate(table._first_slots(table.pairs[:-1]).tolist()):
            while table.slots[slot] != _NO_MERGE:
                slot = (slot + 1) % len(table.slots)
            table.slots[slot] = rank
        return table

    def __getitem__(self, pairs: np.ndarray) -> np.ndarray:
        slots = self._first_slots(pairs)
        ranks = self.slots.take(slots).astype(np.int64)
        pending = np.flatnonzero(self._is_other(ranks, pairs))
        while len(pending):
            slots[pending] += 1
            ranks[pending] = self.slots.take(slots[pending], mode="wrap")
            pending = pending[self._is_other(ranks[pending], pairs[pending])]
        return ranks

    def _first_slots(self, pairs: np.ndarray) -> np.ndarray:
        return (
            pairs * _HASH_MULTIPLIER >> 65 - len(self.slots).bit_length()
            & len(self.slots) - 1
        )

    def _is_other(self, ranks: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        return (ranks != _NO_MERGE) & (self.pairs.take(ranks, mode="clip") != pairs)


class FragmentCache:
    """An LRU cache of token IDs by fragment, holding up to ``max_bytes`` of fragments."""

    def __init__(self, max_bytes: int = _FRAGMENT_CACHE_BYTES):
        self.limit = max_bytes
        self.fragments = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(
        self, fragments: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return token IDs for distinct ``fragments``, calling ``encode_fn`` on cache misses."""
        indices = pc.index_in(self.fragments, fragments)
        hits = indices.drop_null().to_numpy()
        is_unused = indices.is_null()
        misses = np.delete(np.arange(len(fragments)), hits)
        ids = pa.concat_arrays(
            [self.ids.filter(indices.is_valid()), encode_fn(fragments.take(misses))]
        )
        ids = ids.take(pc.inverse_permutation(np.concatenate([hits, misses])))

        by_recency = pa.concat_arrays([fragments, self.fragments.filter(is_unused)])
        num_retained = (
            np.searchsorted(to_utf8_bytes(by_recency)[1], self.limit, "right") - 1
        )
        self.fragments = by_recency[:num_retained]
        self.ids = pa.concat_arrays([ids, self.ids.filter(is_unused)])[:num_retained]
        return ids


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer, about the size of its file (a few MB)."""

    definition: str
    tokens: pa.Array
    specials: dict[bytes, int]
    byte_ids: np.ndarray
    merge_ranks: MergeRanks
    merge_results: np.ndarray
    is_forced_cut: np.ndarray

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> Vocabulary:
        """Read a ``tokenizers`` file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        definition = path.read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        vocab = config["model"]["vocab"]
        char_to_byte = dict(zip(_BYTE_TO_UNICODE, range(256)))
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_token |= {
            token_id: content for content, token_id in special_tokens.items()
        }
        tokens = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        return cls(
            definition,
            tokens,
            special_tokens,
            byte_ids=np.array([vocab[char] for char in _BYTE_TO_UNICODE], np.int32),
            merge_ranks=MergeRanks.of(
                [vocab[left] << 32 | vocab[right] for left, right in merges]
            ),
            merge_results=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            is_forced_cut=_find_unmergeable_pairs(tokens),
        )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets at which texts can be split without changing their token IDs."""
        longest_first = sorted(self.specials, key=len, reverse=True)
        special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        special_spans = [
            match.span()
            for start, end in pairwise(offsets.tolist())
            for match in special_pattern.finditer(data.data, start, end)
        ]
        is_segment_boundary = np.zeros(len(data) + 1, bool)
        is_segment_boundary[offsets] = is_segment_boundary[
            np.array(special_spans, int).ravel()
        ] = True
        is_boundary = find_pretoken_boundaries(data, is_segment_boundary)
        is_boundary[1:-1] |= self.is_forced_cut[_byte_pairs(data)]
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def encode(
        self, texts: pa.Array, fragment_cache: FragmentCache | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token IDs and per-text offsets."""
        data, offsets = to_utf8_bytes(texts)
        boundaries = self.cuts(data, offsets)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        fragment_cache = fragment_cache or FragmentCache()
        ids, id_offsets = flatten_lists(
            fragment_cache.ids_of(fragments.dictionary, self._encode_fragments)
        )
        # View the IDs as binary: Arrow copies strings in bulk, but lists element by element.
        as_bytes = to_binary_array(ids.view(np.uint8), id_offsets * ids.itemsize)
        id_bytes, byte_offsets = to_utf8_bytes(as_bytes.take(fragments.indices))
        return (
            id_bytes.view(ids.dtype),
            byte_offsets[np.searchsorted(boundaries, offsets)] // ids.itemsize,
        )

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each list of token IDs, skipping unknown IDs and replacing invalid UTF-8."""
        flat_ids = pc.list_flatten(ids)
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(is_known, flat_ids, None)).fill_null(b"")
        data, byte_offsets = to_utf8_bytes(tokens)
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return [
            text.decode(errors="replace")
            for text in to_binary_array(data, byte_offsets[offsets]).to_pylist()
        ]

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        is_special = pc.is_in(fragments, pa.array(list(self.specials), fragments.type))
        is_long = pc.greater(pc.binary_length(fragments), _MAX_VECTORIZED_LENGTH)
        needs_fallback = pc.or_(is_special, is_long).to_numpy(zero_copy_only=False)
        fallback_indices = np.flatnonzero(needs_fallback)
        vectorized_indices = np.flatnonzero(~needs_fallback)
        model = _load_bpe_model(self.definition) if is_long.true_count else None
        encoded = (
            self._encode_alone(fragment, model)
            for fragment in fragments.take(fallback_indices).to_pylist()
        )
        parts = [(fallback_indices, pa.array(encoded, pa.list_(pa.int32())))]
        for start in range(0, len(vectorized_indices), _FRAGMENT_BATCH_SIZE):
            parts += self._encode_in_step(
                fragments, vectorized_indices[start : start + _FRAGMENT_BATCH_SIZE]
            )
        indices, ids = zip(*parts)
        return pa.concat_arrays(ids).take(
            pc.inverse_permutation(np.concatenate(indices))
        )

    def _encode_alone(self, fragment: bytes, model: Model | None) -> list[int]:
        if fragment in self.specials:
            return [self.specials[fragment]]
        mapped_text = fragment.decode("latin-1").translate(_BYTE_TO_UNICODE)
        return [token.id for token in model.tokenize(mapped_text)]

    def _encode_in_step(self, fragments: pa.Array, indices: np.ndarray) -> list[tuple]:
        """Run vectorized merges, returning ``(indices, ids)`` of the fragments done per pass."""
        data, offsets = to_utf8_bytes(fragments.take(indices))
        symbols = self.byte_ids[data]
        lengths = np.diff(offsets)
        ranks = self._ranks(symbols, np.arange(len(symbols)))
        results = []
        while len(indices):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best_merges >> 32 != _NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            finished_ids = to_list_array(
                symbols[~keep_mask], lengths_to_offsets(lengths[~has_merge])
            )
            results.append((indices[~has_merge], finished_ids))

            left_pos = best_merges[has_merge] & 0xFFFFFFFF
            symbols[left_pos] = self.merge_results[best_merges[has_merge] >> 32]
            keep_mask[left_pos + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            indices = indices[has_merge]
            lengths = lengths[has_merge] - 1
            merged_pos = (
                left_pos - offsets[:-1][has_merge] + lengths_to_offsets(lengths)[:-1]
            )
            changed_pos = np.concatenate([merged_pos - 1, merged_pos])
            ranks[changed_pos] = self._ranks(symbols, changed_pos)
        return results

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the merge rank of the symbol pair starting at each of ``positions``."""
        pairs = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="clip"
        )
        return self.merge_ranks[pairs]


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Encode each row's full text into token ``ids``. Null or empty text yields an empty list.

    No tokens are added, and there is no truncation or padding. Special token strings in the text
    are encoded as those tokens.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)
    fragment_cache = FragmentCache()
    encoded = map_values(
        select_passthrough_and_text(documents, text_col, keep),
        lambda texts: [
            to_list_array(*broadcast_vocab.value.encode(texts, fragment_cache))
        ],
        "ids array<int>",
        ENCODING_SLICE_BYTES,
    )
    return unpack_passthrough(encoded)


def encode_and_verify(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Like :func:`encode`, but add a ``decode_exactly`` round-trip check in the same task."""
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = to_list_array(*broadcast_vocab.value.encode(texts))
        return ids, pc.equal(
            texts, pa.array(broadcast_vocab.value.decode(ids), texts.type)
        )

    result_schema = "ids array<int>, decode_exactly boolean"
    texts = select_passthrough_and_text(documents, text_col, keep)
    return unpack_passthrough(
        map_values(texts, round_trip, result_schema, ENCODING_SLICE_BYTES)
    )


def decode(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    keep: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Decode each row's token IDs into ``text``, including special tokens.

    A null list yields an empty string. Null and unknown IDs are skipped. Invalid UTF-8, such as
    when a list ends mid-character, is replaced with U+FFFD.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    decoded = map_values(
        encoded.select(pack_passthrough(keep), column(ids_col).alias("ids")),
        lambda values: [broadcast_vocab.value.decode(values)],
        "text string",
    )
    return unpack_passthrough(decoded)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _find_unmergeable_pairs(tokens: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_bytes(tokens)
    is_inside_token = np.ones(len(data) + 1, bool)
    is_inside_token[offsets] = False
    return np.bincount(_byte_pairs(data)[is_inside_token[1:-1]], minlength=2**16) == 0


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, unsupported_options))
        and not any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )


@cache
def _load_bpe_model(definition: str):
    return Tokenizer.from_str(definition).model
