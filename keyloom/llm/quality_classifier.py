"""Text quality scoring based on compression with two zstandard dictionaries.

One dictionary is trained on good texts and one on bad texts. A text's *margin* is the number of
bytes the good dictionary saves over the bad one, per byte of text. Platt scaling converts the
margin to a probability. Texts are compressed in blocks because, in a long text, back-references to
the text itself would soon outweigh the dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from keyloom.llm.tasks import PassthroughColumns, column, map_texts, unpack_passthrough

BLOCK_BYTES = 2048
DICTIONARY_BYTES = 112 * 2**10
COMPRESSION_LEVEL = 3

_NUM_FOLDS = 3
# Smooth each margin with this many bytes at the average margin, to stabilize very short texts.
_PRIOR_BYTES = 256


@dataclass(frozen=True)
class DictionaryPair:
    """Serialized compression dictionaries for the good and bad classes."""

    good: bytes
    bad: bytes

    @classmethod
    def train(
        cls, good_texts: Sequence[bytes], bad_texts: Sequence[bytes]
    ) -> DictionaryPair:
        """Train one dictionary per class."""
        return cls(_train_dictionary(good_texts), _train_dictionary(bad_texts))

    def savings(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the total bytes saved per text by the good dictionary relative to the bad one."""
        return _compute_compressed_sizes(self.bad, texts) - _compute_compressed_sizes(
            self.good, texts
        )


@dataclass(frozen=True)
class CompressionClassifier:
    """A dictionary pair and its margin-to-probability calibration, under 250 KB in total."""

    dictionaries: DictionaryPair
    average_margin: float
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, good_texts: Sequence[bytes], bad_texts: Sequence[bytes]
    ) -> CompressionClassifier:
        """Train the dictionaries and calibrate probabilities on out-of-fold margins.

        If either class has no examples, every text scores the smoothed fraction of good examples.
        """
        savings, examples, is_good = [], [], []
        for fold in range(_NUM_FOLDS):
            train_sets = (
                [text for i, text in enumerate(texts) if i % _NUM_FOLDS != fold]
                for texts in (good_texts, bad_texts)
            )
            holdout_good = good_texts[fold::_NUM_FOLDS]
            holdout_bad = bad_texts[fold::_NUM_FOLDS]
            savings.extend(
                DictionaryPair.train(*train_sets).savings([*holdout_good, *holdout_bad])
            )
            examples += [*holdout_good, *holdout_bad]
            is_good += [True] * len(holdout_good) + [False] * len(holdout_bad)
        average_margin = sum(savings) / max(sum(map(len, examples)), 1)
        margins = _compute_margins(np.array(savings), examples, average_margin)
        slope, intercept = _fit_platt_scaling(margins, np.array(is_good, bool))
        return cls(
            DictionaryPair.train(good_texts, bad_texts),
            float(average_margin),
            slope,
            intercept,
        )

    def score(
        self,
        documents: DataFrame,
        text_col: str = "text",
        keep: PassthroughColumns = ("doc_id",),
    ) -> DataFrame:
        """Compute each row's ``margin`` and ``score``, the probability that its text is good.

        Identical texts get identical scores. Null and empty texts get the score of an average text.
        """
        schema = "margin double, score double"
        return unpack_passthrough(
            map_texts(documents, text_col, keep, self._score, schema)
        )

    def _score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        margins = _compute_margins(
            self.dictionaries.savings(encoded), encoded, self.average_margin
        )
        return margins, _sigmoid(self.slope * margins + self.intercept)


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    examples_per_class: int = 1500,
    max_example_bytes: int = 32 * 2**10,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> CompressionClassifier:
    """Fit a classifier on a bounded sample of the documents that ``labels`` marks 1 or 0.

    Documents are sampled by key hash, with at most ``examples_per_class`` texts per class and none
    longer than ``max_example_bytes``. Null keys, null labels, conflicting labels and empty texts
    are ignored. If a key has multiple texts, the lexicographically smallest is used.
    """
    texts = documents.select(
        column(key_col).alias("key"), column(text_col).alias("text")
    )
    consistent_labels = (
        labels.groupBy(column(key_col).alias("key"))
        .agg(
            F.min(column(label_col)).alias("label"),
            F.max(column(label_col)).alias("highest"),
        )
        .filter("label = highest")
        .join(texts.select("key").distinct(), "key", "semi")
    )
    good_labels, bad_labels = (
        consistent_labels.filter(col("label") == value)
        .orderBy(xxhash64("key"), "key")
        .limit(examples_per_class)
        for value in (1, 0)
    )
    sample = (
        texts.join(broadcast(good_labels.union(bad_labels)), "key")
        .filter(octet_length("text").between(1, max_example_bytes))
        .groupBy("key", "label")
        .agg(F.min("text").alias("text"))
        .select(xxhash64("text"), "label", "text")
    )
    # Deduplicate so that training texts don't leak into the calibration folds.
    examples = sorted(set(sample.collect()))
    return CompressionClassifier.fit(
        *(
            [text.encode() for _, label, text in examples if label == value]
            for value in (1, 0)
        )
    )


def _split_into_blocks(text: bytes) -> list[bytes]:
    num_blocks = -(-len(text) // BLOCK_BYTES)
    return [
        text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    ]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    blocks = [block for text in texts for block in _split_into_blocks(text)]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, blocks, k=256, d=6, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Too little training data. Fall back to raw content, since any bytes are a valid dictionary.
        return b"".join(blocks)[-DICTIONARY_BYTES:]
    return dictionary.as_bytes()


def _compute_compressed_sizes(dictionary: bytes, texts: Sequence[bytes]) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    ).compress
    return np.array(
        [
            sum(len(compress(block)) for block in _split_into_blocks(text))
            for text in texts
        ],
        int,
    )


def _compute_margins(
    savings: np.ndarray, texts: Sequence[bytes], average_margin: float
) -> np.ndarray:
    lengths = np.fromiter(map(len, texts), int)
    return (savings + average_margin * _PRIOR_BYTES) / (lengths + _PRIOR_BYTES)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method. Platt's soft targets keep both finite."""
    num_good = is_good.sum()
    num_bad = (~is_good).sum()
    if not (num_good and num_bad and margins.std()):
        return 0.0, float(np.log((num_good + 1) / (num_bad + 1)))
    targets = np.where(is_good, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    features = np.column_stack([margins / margins.std(), np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(50):
        predictions = _sigmoid(features @ weights)
        hessian = (
            features.T * predictions * (1 - predictions)
        ) @ features + 1e-3 * np.eye(2)
        weights += np.linalg.solve(hessian, features.T @ (targets - predictions))
    return float(weights[0] / margins.std()), float(weights[1])
