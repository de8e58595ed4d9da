"""A trigram language model of a full corpus, stored as Elias-Fano tries in shared files.

The model is unpruned, so it grows with the corpus and is never loaded in one place. Trigrams are
sharded by their middle word, which gives each shard everything needed for smoothing and backoff.
Training shuffles the trigrams once; scoring takes one more shuffle, to tasks that memory-map the
shard's file.

To handle skew, a word that is too frequent for one shard is split into several *heads*, each
covering a subset of its next words. Smoothing denominators are aggregated across all of a word's
heads before the tries are built, so scores do not depend on whether or how a word is split.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keyloom.llm import parcels
from keyloom.llm.arrays import (
    to_binary_array,
    factorize_pairs,
    factorize,
    lengths_to_offsets,
    lengths_to_segment_ids,
    splitmix64,
    stable_argsort,
    to_utf8_bytes,
)
from keyloom.llm.context_totals import CONTEXT_COUNTS_SCHEMA, ContextTotals
from keyloom.llm.ngram_trie import (
    COST_QUANTIZATION_STEP,
    Trie,
    quantize_probabilities,
    count_contexts,
)
from keyloom.llm.parcels import Columns, unpack
from keyloom.llm.shared_arrays import load_arrays, write_arrays
from keyloom.llm.tasks import PassthroughColumns, unpack_passthrough
from keyloom.llm.word_ids import START, UNKNOWN, TokenizedChunks, WordIds
from keyloom.sources.files import Location, resolve_output_folder, temporary_folder
from keyloom.sources.staging import release, stage

_HEADS_PER_SHARD = 4
_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class TrigramModel:
    """A lightweight handle (a few KB) to a model's files."""

    words: WordIds
    shard_size: int
    discounts: tuple[float, float]

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        discounts: tuple[float, float] = (0.8, 0.9),
        shard_size: int = 2**20,
        text_col: str = "text",
    ) -> TrigramModel:
        """Train on all rows, including duplicates, and save the model to a new ``folder``.

        Tokens are ASCII-lowercased words plus one end token per text; null text is treated as
        empty. ``discounts``, between 0 and 1, are subtracted from the bigram and trigram counts.
        Each shard is built from about ``shard_size`` tokens. Empty input produces an empty model.
        If ``folder`` is omitted, the model lasts for the lifetime of the Spark application.
        """
        spark = documents.sparkSession
        folder = Location(spark, resolve_output_folder(spark, folder)).qualified()
        Location(spark, f"{folder}/settings.json").create_text(
            json.dumps([shard_size, discounts])
        )
        chunks = TokenizedChunks.of(documents, text_col, keep=[lit(0)])
        words = WordIds.count(chunks, folder, shard_size)
        resolved_df = words.resolve(chunks)
        release(chunks.rows)

        model = cls(words, shard_size, discounts)
        encoded_df = resolved_df.select("lengths", "ids", "tokens")
        counts_df = parcels.send_messages(encoded_df, model._counts, model._shards)
        by_shard = parcels.pad_with_empty_messages(
            counts_df, model._shards, columns=5
        ).groupBy("address")
        with temporary_folder(spark) as temp_dir:
            staging_dir = Location(spark, temp_dir).qualified()
            partial_totals_df = by_shard.applyInArrow(
                lambda group: model._tally(group, staging_dir), CONTEXT_COUNTS_SCHEMA
            )
            model._totals.write(partial_totals_df)
            release(resolved_df)
            num_tasks = min(
                model._shards, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
            )
            shards_df = spark.range(model._shards, numPartitions=num_tasks)
            shards_df.mapInArrow(
                lambda batches: model._build(batches, staging_dir), shards_df.schema
            ).count()
        class_stats = [words.class_sizes.tolist(), words.class_tokens.tolist()]
        Location(spark, f"{folder}/words.json").create_text(
            json.dumps([words.shards, class_stats])
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrigramModel:
        """Load the model saved to ``folder`` by a completed :meth:`train` run."""
        (shard_size, discounts), (num_shards, class_stats) = (
            json.loads(Location(spark, f"{folder}/{name}.json").read_text())
            for name in ("settings", "words")
        )
        words = WordIds(
            Location(spark, folder).qualified(), num_shards, *np.array(class_stats)
        )
        return cls(words, shard_size, tuple(discounts))

    def score(
        self,
        documents: DataFrame,
        text_col: str = "text",
        keep: PassthroughColumns = ("doc_id",),
    ) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` and two log10 probabilities for each row's full text.

        ``score`` uses the trigram model and ``unigram_score`` uses exact unigram counts. Null text
        is treated as empty, which counts as one token. Duplicate rows produce duplicate results.
        """
        chunks = TokenizedChunks.of(documents, text_col, keep)
        resolved_df = self.words.resolve(chunks)
        release(chunks.rows)
        encoded_df = resolved_df.select("chunk", "lengths", "ids", "tokens")
        requests_df = parcels.send_messages(encoded_df, self._questions, self._shards)
        costs_df = (
            parcels.forward_messages(
                requests_df, partial(self._answers, _TrieCache()), chunks.count
            )
            .groupBy("address")
            .applyInArrow(
                lambda responses: _sum_costs(responses), "chunk long, costs array<long>"
            )
        )
        scores_df = stage(
            resolved_df.join(costs_df, "chunk")
            .selectExpr(
                "inline(arrays_zip(kept, lengths, known, unigram_scores, costs))"
            )
            .selectExpr(
                "kept",
                "lengths AS n_tokens",
                "known AS n_known",
                "unigram_scores AS unigram_score",
                f"-costs * {COST_QUANTIZATION_STEP}D AS score",
            )
        )
        release(resolved_df)
        return unpack_passthrough(scores_df)

    @property
    def _shards(self) -> int:
        return self.words.tokens // self.shard_size + 1

    @property
    def _heads_by_class(self) -> np.ndarray:
        mean_counts = self.words.class_tokens // self.words.class_sizes
        return mean_counts * _HEADS_PER_SHARD // self.shard_size + 1

    @property
    def _totals(self) -> ContextTotals:
        return ContextTotals(self.words, self._heads_by_class > 1, self.shard_size)

    def _heads(self, middle_words: np.ndarray, next_words: np.ndarray) -> np.ndarray:
        return self.words.parts(middle_words, self._heads_by_class, next_words)

    def _split_words(self, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of heads that belong to split words, and the IDs of those words."""
        heads_per_word = self._heads_by_class
        class_sizes = self.words.class_sizes
        head_offsets = lengths_to_offsets(heads_per_word * class_sizes)
        class_idx = np.searchsorted(head_offsets, heads, "right") - 1
        split_idx = np.flatnonzero(heads_per_word[class_idx] > 1)
        class_idx = class_idx[split_idx]
        return (
            split_idx,
            lengths_to_offsets(class_sizes)[class_idx]
            + (heads[split_idx] - head_offsets[class_idx]) // heads_per_word[class_idx],
        )

    def _shared_totals(self, prev_words: np.ndarray, heads: np.ndarray) -> np.ndarray:
        totals, (split_idx, middle_words) = np.zeros(
            (2, len(heads)), np.int64
        ), self._split_words(heads)
        totals[:, split_idx] = self._totals.find(prev_words[split_idx], middle_words)
        return totals

    def _trigrams(
        self, lengths: list[int], ids: bytes, tokens: bytes
    ) -> tuple[np.ndarray, ...]:
        """Return ``(a, head, c)`` for every token ``c`` in a chunk."""
        next_words = unpack(ids)[0][unpack(tokens)[0]]
        text_starts = lengths_to_offsets(lengths)[:-1]
        middle_words = np.roll(next_words, 1)
        middle_words[text_starts] = START
        prev_words = np.roll(middle_words, 1)
        prev_words[text_starts] = START
        return prev_words, self._heads(middle_words, next_words), next_words

    def _dealt(self, *columns: np.ndarray) -> Columns:
        """Partition trigram-keyed records by shard, sorting by head for better compression."""
        heads, head_idx = factorize(columns[1])
        shard_ids = splitmix64(heads) % self._shards
        order = stable_argsort(
            (shard_ids * len(heads) + np.arange(len(heads)))[head_idx]
        )
        return shard_ids[head_idx[order]], *(values[order] for values in columns)

    def _counts(self, *encoded) -> Columns:
        trigrams = pa.table(self._trigrams(*encoded), ["before", "head", "after"])
        grouped = trigrams.group_by(trigrams.column_names, use_threads=False)
        counts = grouped.aggregate([([], "count_all")])
        return self._dealt(*(values.to_numpy() for values in counts.columns))

    def _questions(self, chunk_id: int, lengths: list[int], *encoded) -> Columns:
        *trigrams, text_ids = self._dealt(
            *self._trigrams(lengths, *encoded), lengths_to_segment_ids(lengths)
        )
        return *trigrams, np.full_like(text_ids, chunk_id), text_ids

    def _file(self, shard_id: int) -> str:
        return f"{self.words.folder}/trie-{shard_id}.arrow"

    def _tally(self, messages: pa.Table, staging_dir: str) -> pa.Table:
        """Write a shard's messages to ``staging_dir`` and return its totals for split words."""
        payloads = to_utf8_bytes(messages["payload"].combine_chunks())
        write_arrays(f"{staging_dir}/{messages['address'][0].as_py()}.arrow", payloads)
        records = parcels.unpack_messages(messages)
        *trigrams, counts = records[:, self._split_words(records[1])[0]]
        prev_words, heads, totals = count_contexts(trigrams, counts)
        return self._totals.tallies(prev_words, self._split_words(heads)[1], totals)

    def _build(
        self, shard_batches: Iterable[pa.RecordBatch], staging_dir: str
    ) -> Iterator[pa.RecordBatch]:
        smoothing_args = self.words.unigram, self._shared_totals, self.discounts
        for batch in shard_batches:
            for shard_id in batch["id"].to_pylist():
                payloads = to_binary_array(
                    *load_arrays(f"{staging_dir}/{shard_id}.arrow")
                )
                _, *trigrams, counts = unpack(*payloads.to_pylist())
                trie = Trie.estimate(trigrams, counts, *smoothing_args)
                write_arrays(self._file(shard_id), trie.buffers())
            yield batch

    def _answers(
        self, load_trie: Callable[[str], Trie], requests: np.ndarray
    ) -> Columns:
        """Score a batch of one shard's trigrams, returning ``(chunk, text, cost)`` per text."""
        shard_ids, *trigrams, chunk_ids, text_ids = requests
        trie = load_trie(self._file(shard_ids[0]))
        unigram_costs = quantize_probabilities(self.words.unigram(trigrams[2]))
        costs = trie.costs(trigrams, unigram_costs, self._shared_totals, self.discounts)
        encoded_chunks = pc.dictionary_encode(chunk_ids)
        (chunk_ids, text_ids), group_idx = factorize_pairs(
            encoded_chunks.indices.to_numpy().astype(np.int64), text_ids
        )
        return (
            encoded_chunks.dictionary.to_numpy()[chunk_ids],
            text_ids,
            np.bincount(group_idx, costs).astype(int),
        )


class _TrieCache:
    """A per-task trie loader that caches the most recently used trie."""

    path = trie = None

    def __call__(self, path: str) -> Trie:
        if path != self.path:
            self.path, self.trie = path, Trie.from_buffers(load_arrays(path))
        return self.trie


def _sum_costs(responses: pa.Table) -> pa.Table:
    totals = np.bincount(*parcels.unpack_messages(responses)).astype(np.int64)
    return pa.table({"chunk": responses["address"][:1], "costs": [totals]})
