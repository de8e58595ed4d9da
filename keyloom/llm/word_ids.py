"""A sharded vocabulary of unbounded size, and texts encoded as chunks of word ids.

Words are sharded by 64-bit hash, counted, and stored in shared files. Ids are assigned by
*frequency class*, the approximate logarithm of a word's count. A word's frequency can therefore be
estimated from its id using a table of a few hundred classes, which is the only data collected to
the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from keyloom.llm import parcels
from keyloom.llm.arrays import (
    factorize,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
    segment_sums,
)
from keyloom.llm.parcels import pack, unpack
from keyloom.llm.shared_arrays import load_arrays, write_arrays
from keyloom.llm.tasks import (
    PassthroughColumns,
    slice_batches,
    select_passthrough_and_text,
    prepare_session,
)
from keyloom.llm.words import Words
from keyloom.sources.staging import release, stage, stage_with_metrics

# Reserved ids for the start-of-text token and out-of-vocabulary words.
START, UNKNOWN = 0, 1
# Additive smoothing constant for all unigram counts, including the unknown word's.
PSEUDOCOUNT = 0.1

_SHARD_COUNTS_SCHEMA = "shard long, words binary, classes array<struct<class long, size long, tokens long>>"
_END_HASH = 0
_CHUNK_BYTES = 6 * 2**20
_CLASSES_PER_DOUBLING = 8


@dataclass(frozen=True)
class TokenizedChunks:
    """Staged tokenized texts, a few MB per row. Each row is dictionary-encoded independently."""

    rows: DataFrame
    count: int
    texts: int
    words: int

    @classmethod
    def of(
        cls, documents: DataFrame, text: str, keep: PassthroughColumns
    ) -> TokenizedChunks:
        """Tokenize each text into ASCII-lowercased words followed by an end-of-text token."""
        texts = select_passthrough_and_text(documents, text, keep)
        result_schema = "lengths array<long>, n_words long, words binary, tokens binary"
        passthrough_field = StructField(
            "kept", ArrayType(texts.schema["kept"].dataType)
        )
        prepare_session(documents.sparkSession)
        df, metrics = stage_with_metrics(
            texts.mapInArrow(
                _tokenize,
                StructType([passthrough_field, *StructType.fromDDL(result_schema)]),
            ).withColumn("chunk", monotonically_increasing_id()),
            count=F.count("*"),
            texts=expr("zeroifnull(sum(size(lengths)))"),
            words=expr("zeroifnull(sum(n_words))"),
        )
        return cls(df, **metrics)


@dataclass(frozen=True, eq=False)
class WordIds:
    """A stored vocabulary's location and its word and token counts per class, in id order."""

    folder: str
    shards: int
    class_sizes: np.ndarray
    class_tokens: np.ndarray

    @classmethod
    def count(cls, chunks: TokenizedChunks, folder: str, shard_size: int) -> WordIds:
        """Count the words in ``chunks``, assign ids and write the vocabulary to ``folder``."""
        n_shards = chunks.words // shard_size + 1
        messages = parcels.send_messages(
            chunks.rows.select("words"),
            lambda words: _shard_by_hash(n_shards, *unpack(words)),
            n_shards,
        )
        shard_counts = stage(
            parcels.pad_with_empty_messages(messages, n_shards, columns=3)
            .groupBy("address")
            .applyInArrow(
                lambda shard_messages: _count_shard(shard_messages),
                _SHARD_COUNTS_SCHEMA,
            )
        )
        shard_classes = shard_counts.selectExpr("shard", "inline(classes)")
        classes = sorted(
            shard_classes.groupBy("class").sum("size", "tokens").collect(), reverse=True
        )
        class_table = np.array([(-1, 1, chunks.texts), (-2, 1, 0), *classes])
        vocabulary = cls(folder, n_shards, class_table[:, 1], class_table[:, 2])

        class_offsets = dict(
            zip(
                class_table[:, 0].tolist(),
                lengths_to_offsets(class_table[:, 1]).tolist(),
            )
        )
        offset_in_class = F.sum("size").over(
            Window.partitionBy("class").orderBy("shard")
        ) - col("size")
        shard_offsets = (
            shard_classes.select(
                "shard", array("class", offset_in_class).alias("place")
            )
            .groupBy("shard")
            .agg(sort_array(collect_list("place")).alias("places"))
        )

        by_shard = (
            shard_counts.drop("classes")
            .join(shard_offsets, "shard", "left")
            .groupBy("shard")
        )
        by_shard.applyInArrow(
            lambda shard: vocabulary._store(shard, class_offsets), "shard long"
        ).count()
        release(shard_counts)
        return vocabulary

    @property
    def tokens(self) -> int:
        """Total number of tokens counted."""
        return int(self.class_tokens[UNKNOWN:].sum())

    def class_of(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's class index; :data:`START` and :data:`UNKNOWN` each have their own."""
        return np.searchsorted(np.cumsum(self.class_sizes), ids, "right")

    def parts(
        self, ids: np.ndarray, buckets_by_class: np.ndarray, salt_ids: np.ndarray
    ) -> np.ndarray:
        """Return each word's bucket, using the corresponding word in ``salt_ids`` as the salt.

        ``buckets_by_class`` gives the number of buckets per word in each frequency class. Buckets
        are numbered consecutively in word id order.
        """
        sizes = self.class_sizes
        class_idx = self.class_of(ids)
        shift = (
            lengths_to_offsets(buckets_by_class * sizes)[:-1]
            - lengths_to_offsets(sizes)[:-1] * buckets_by_class
        )
        return (
            shift[class_idx]
            + ids * buckets_by_class[class_idx]
            + salt_ids % buckets_by_class[class_idx]
        )

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Convert word counts to smoothed unigram probabilities."""
        vocab_size = self.class_sizes[UNKNOWN:].sum()
        return (counts + PSEUDOCOUNT) / (self.tokens + PSEUDOCOUNT * vocab_size)

    def class_probabilities(self) -> np.ndarray:
        """Return the per-word probability for each frequency class, based on its mean count."""
        return self.probability(self.class_tokens / self.class_sizes)

    def unigram(self, ids: np.ndarray) -> np.ndarray:
        """Estimate each word's unigram probability from its frequency class."""
        return self.class_probabilities()[self.class_of(ids)]

    def resolve(self, chunks: TokenizedChunks) -> DataFrame:
        """Look up the vocabulary ids of the words in each chunk.

        Returns a staged ``(chunk, kept, lengths, known, unigram_scores, ids, tokens)`` DataFrame.
        ``tokens`` are indices into ``ids``, which is sorted and begins with :data:`START`.
        """
        requests = parcels.send_messages(
            chunks.rows.select("chunk", "words"), self._questions, self.shards
        )
        responses = parcels.forward_messages(requests, self._answers, chunks.count)
        passthrough_fields = [
            chunks.rows.schema[name] for name in ("chunk", "kept", "lengths")
        ]
        result_schema = (
            "known array<long>, unigram_scores array<double>, ids binary, tokens binary"
        )
        return stage(
            chunks.rows.drop("words", "n_words")
            .groupBy("chunk")
            .cogroup(responses.groupBy("address"))
            .applyInArrow(
                lambda chunk, chunk_responses: self._with_ids(chunk, chunk_responses),
                StructType([*passthrough_fields, *StructType.fromDDL(result_schema)]),
            )
        )

    def _file(self, shard: int) -> str:
        return f"{self.folder}/words-{shard}.arrow"

    def _store(self, shard: pa.Table, class_offsets: dict[int, int]) -> pa.Table:
        [(shard_id, words, shard_offsets)] = (row.values() for row in shard.to_pylist())
        hashes, counts = unpack(words)
        start_ids = np.array(
            [
                class_offsets[freq_class] + offset
                for freq_class, offset in shard_offsets or ()
            ],
            int,
        )
        _, class_idx = factorize(_frequency_classes(counts))
        ids = np.empty_like(counts)
        ids[stable_argsort(class_idx)] = concat_ranges(
            start_ids, np.bincount(class_idx)
        )
        write_arrays(self._file(shard_id), [hashes, ids, counts])
        return shard.select(["shard"])

    def _questions(self, chunk: int, words: bytes) -> parcels.Columns:
        hashes, _ = unpack(words)
        return _shard_by_hash(
            self.shards, hashes, np.full_like(hashes, chunk), np.arange(len(hashes))
        )

    def _answers(self, requests: np.ndarray) -> parcels.Columns:
        shard, requested_hashes, chunk, word_idx = requests
        hashes, ids, counts = load_arrays(self._file(shard[0]))
        match_idx = pc.index_in(requested_hashes, pa.array(hashes))
        results = pc.take(ids, match_idx).fill_null(UNKNOWN), pc.take(
            counts, match_idx
        ).fill_null(0)
        return chunk, word_idx, *(values.to_numpy() for values in results)

    def _with_ids(self, chunk: pa.Table, responses: pa.Table) -> pa.Table:
        results = parcels.unpack_messages(responses)
        _, ids, counts = results[:, stable_argsort(results[0])]
        [tokens] = unpack(chunk["tokens"][0].as_py())
        offsets = lengths_to_offsets(chunk["lengths"][0].values)
        scores = np.add.reduceat(
            np.log10(self.probability(counts))[tokens], offsets[:-1]
        )
        unique_ids, inverse = factorize(np.append(ids, START))
        return pa.table(
            {
                **{name: chunk[name] for name in ("chunk", "kept", "lengths")},
                "known": [segment_sums((counts > 0)[tokens], offsets)],
                "unigram_scores": [scores],
                "ids": [pack(unique_ids)],
                "tokens": [pack(inverse[tokens])],
            }
        )


def _tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _CHUNK_BYTES):
        words = Words(pc.ascii_lower(batch["text"]))
        encoded = pc.dictionary_encode(
            np.insert(words.hashes(), words.offsets[1:], _END_HASH)
        )
        hashes, inverse = np.unique(encoded.dictionary, return_inverse=True)
        tokens = inverse[encoded.indices]
        yield pa.record_batch(
            {
                "kept": to_list_array(batch["kept"], np.array([0, len(batch)])),
                "lengths": [words.counts + 1],
                "n_words": [len(hashes)],
                "words": [pack(hashes, np.bincount(tokens))],
                "tokens": [pack(tokens)],
            }
        )


def _shard_by_hash(
    n_shards: int, hashes: np.ndarray, *payload: np.ndarray
) -> parcels.Columns:
    """Range-partition words by hash, so words sorted by hash are also sorted by shard."""
    return ((hashes >> 32) + 2**31) * n_shards >> 32, hashes, *payload


def _frequency_classes(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        2 ** np.arange(0, 63, 1 / _CLASSES_PER_DOUBLING), counts + 0.5
    )


def _count_shard(messages: pa.Table) -> pa.Table:
    hashes, counts = parcels.unpack_messages(messages)
    hashes, inverse = np.unique(hashes, return_inverse=True)
    counts = np.bincount(inverse, counts).astype(np.int64)
    classes, class_idx = factorize(_frequency_classes(counts))
    summary = pa.StructArray.from_arrays(
        [
            classes,
            np.bincount(class_idx),
            np.bincount(class_idx, counts).astype(np.int64),
        ],
        ["class", "size", "tokens"],
    )
    return pa.table(
        {
            "shard": messages["address"][:1],
            "words": [pack(hashes, counts)],
            "classes": to_list_array(summary, np.array([0, len(summary)])),
        }
    )
