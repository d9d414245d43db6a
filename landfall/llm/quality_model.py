"""A quality classifier: a factorisation machine over word, structural and metadata features.

Each feature has a weight and a latent vector, and pairwise interactions are the dot products of
those vectors (Rendle, 2010). The sum over all pairs is half the difference between the squared sum
and the sum of squares, so scoring is linear in document length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, size, struct

from landfall.llm.batches import (
    RaggedArray,
    as_list,
    limit_arrow_batch_size,
    slices,
    split_words,
)
from landfall.llm.expressions import text_or_empty
from landfall.llm.relations import sample_labelled_documents
from landfall.llm.text_statistics import RATIO_FIELDS, compute_batch_statistics
from landfall.storage.scratch import materialize_with_metrics

MAX_EXAMPLES = 10_000
MAX_WORD_FEATURES = 5_000_000

_STRUCTURAL_FEATURES = ("n_words", *RATIO_FIELDS)
_FEATURES_TYPE = "buckets array<int>, weights array<float>, numbers array<float>"
_SPARSE_ENTRY_DTYPE = np.dtype([("feature", np.int32), ("value", np.float32)])
_MAX_Z_SCORE = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and mini-batch AdaGrad hyperparameters."""

    n_buckets: int = 1 << 16
    n_factors: int = 8
    n_steps: int = 300
    batch_size: int = 128
    learning_rate: float = 0.2
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted model. Standardised numeric features come first, followed by word hash buckets."""

    metadata: tuple[str, ...]
    centres: np.ndarray
    spreads: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    @property
    def n_buckets(self) -> int:
        """The number of buckets that words are hashed into."""
        return len(self.weights) - len(self.centres)

    def entries(self, features: pa.StructArray) -> RaggedArray:
        """Return a sparse row of (feature index, value) pairs per document. No row is empty."""
        numeric = _get_numeric_features(features, len(self.centres))
        z_scores = np.nan_to_num((numeric - self.centres) / self.spreads)
        lengths = features.field("buckets").value_lengths().to_numpy() + len(
            self.centres
        )
        rows = RaggedArray.of_lengths(
            np.empty(lengths.sum(), _SPARSE_ENTRY_DTYPE), lengths
        )
        indices = np.arange(len(rows.values)) - rows.offsets[rows.owners]
        is_word = indices >= len(self.centres)
        indices[is_word] = features.field("buckets").flatten().to_numpy() + len(
            self.centres
        )
        rows.values["feature"] = indices
        rows.values["value"][is_word] = features.field("weights").flatten().to_numpy()
        rows.values["value"][~is_word] = np.clip(z_scores / _MAX_Z_SCORE, -1, 1).ravel()
        return rows

    def forward(self, rows: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row probabilities, each entry's scaled latent vector, and per-row vector sums."""
        feature = rows.values["feature"]
        value = rows.values["value"]
        starts = rows.offsets[:-1]
        terms = self.vectors.take(feature, axis=0) * value[:, None]
        sums = np.add.reduceat(terms, starts)
        unary_terms = (
            self.weights[feature] * value - np.einsum("ij,ij->i", terms, terms) / 2
        )
        logits = self.bias + np.add.reduceat(unary_terms, starts) + (sums**2).sum(1) / 2
        return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, terms, sums


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    config: TrainingConfig = TrainingConfig(),
    max_examples: int = MAX_EXAMPLES,
    max_word_features: int = MAX_WORD_FEATURES,
) -> FactorisationMachine:
    """Fit a model that predicts P(``label`` = 1) from ``text`` and numeric ``metadata`` columns.

    Training uses at most ``max_examples`` documents (see ``sample_labelled_documents``),
    downsampled if needed to about ``max_word_features`` non-zero word features in total. With no
    training examples, the model scores every document 0.5.
    """
    features = _map_features(metadata, config.n_buckets, lambda x: x, _FEATURES_TYPE)
    sample, metrics = materialize_with_metrics(
        sample_labelled_documents(docs, labels, features, max_examples),
        "quality-examples",
        size=F.sum(size("features.buckets")),
    )
    within_budget = pmod("draw", lit(metrics["size"] or 1)) < max_word_features
    examples = sample.filter(within_budget).toArrow().sort_by("draw")
    features = examples["features"].combine_chunks()
    numeric = np.ma.masked_invalid(
        _get_numeric_features(features, len(_STRUCTURAL_FEATURES) + len(metadata))
    )
    n_features = numeric.shape[1] + config.n_buckets
    model = FactorisationMachine(
        tuple(metadata),
        centres=numeric.mean(0).filled(0),
        spreads=np.maximum(numeric.std(0).filled(1), 0.01),
        bias=np.zeros(1, np.float32),
        weights=np.zeros(n_features, np.float32),
        vectors=np.zeros((n_features, config.n_factors), np.float32),
    )
    if len(examples):
        _run_adagrad(
            model, model.entries(features), examples["label"].to_numpy(), config
        )
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add or replace ``score``, the predicted probability from 0 to 1, without a shuffle.

    Null text is treated as empty, and null metadata is imputed with the training mean. Identical
    rows get identical scores. Only ``text`` and the model's metadata columns are read.
    """

    def predict_proba(features: pa.StructArray) -> pa.Array:
        return pa.array(model.forward(model.entries(features))[0])

    score = _map_features(model.metadata, model.n_buckets, predict_proba, "double")
    return docs.withColumn("score", score)


def _map_features(
    metadata: Sequence[str],
    n_buckets: int,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Build an Arrow UDF column that applies ``func`` to the features of each document chunk."""

    @arrow_udf(return_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slices(RaggedArray.of_bytes(batch.field(0)).lengths):
                texts, *meta_arrays = batch[chunk].flatten()
                yield func(_extract_features(texts, meta_arrays, n_buckets))

    limit_arrow_batch_size()
    meta_cols = (
        col(name).try_cast("double").alias(f"m{i}") for i, name in enumerate(metadata)
    )
    return compute(
        struct(text_or_empty("text").cast("binary").alias("text"), *meta_cols)
    )


def _extract_features(
    texts: pa.Array, metadata: Sequence[pa.Array], n_buckets: int
) -> pa.StructArray:
    """Hash lower-cased words, weight by sqrt(relative frequency) and log-scale numeric features."""
    vocabulary, words = split_words(texts)
    hashes = np.fromiter(
        map(zlib.crc32, map(bytes.lower, as_list(vocabulary))), np.int64
    )
    doc_bucket_keys = words.owners * n_buckets + (hashes % n_buckets)[words.values]
    doc_bucket_keys, counts = np.unique(doc_bucket_keys, return_counts=True)
    doc_idx, buckets = np.divmod(doc_bucket_keys, n_buckets)
    offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    statistics = compute_batch_statistics(texts, words)
    numeric = np.column_stack(
        [statistics[name] for name in _STRUCTURAL_FEATURES]
        + [column.to_numpy(zero_copy_only=False) for column in metadata]
    )
    numeric = (np.sign(numeric) * np.log1p(np.sqrt(np.abs(numeric)))).astype(np.float32)
    fields = {
        "buckets": RaggedArray(buckets.astype(np.int32), offsets),
        "weights": RaggedArray(
            np.sqrt(counts / words.lengths[doc_idx]).astype(np.float32), offsets
        ),
        "numbers": RaggedArray(
            numeric.ravel(), np.arange(len(texts) + 1) * numeric.shape[1]
        ),
    }
    return pa.StructArray.from_arrays(
        [rows.to_lists() for rows in fields.values()], list(fields)
    )


def _get_numeric_features(features: pa.StructArray, width: int) -> np.ndarray:
    return features.field("numbers").flatten().to_numpy().reshape(len(features), width)


def _run_adagrad(
    model: FactorisationMachine,
    examples: RaggedArray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Train the model in place to minimise log loss. Steps update only their batch's features."""
    rng = np.random.default_rng(config.seed)
    seen_features = np.unique(examples.values["feature"])
    model.vectors[seen_features] = rng.normal(
        0, 0.05, (len(seen_features), config.n_factors)
    )
    parameters = (model.bias, model.weights, model.vectors)
    accumulators = [np.full_like(param, 1e-3) for param in parameters]
    for _ in range(config.n_steps):
        batch_idx = rng.choice(
            len(labels), min(config.batch_size, len(labels)), replace=False
        )
        batch = examples.take(batch_idx)
        probabilities, terms, sums = model.forward(batch)
        errors = ((probabilities - labels[batch_idx]) / len(batch_idx)).astype(
            np.float32
        )
        active_features, inverse_idx = np.unique(
            batch.values["feature"], return_inverse=True
        )
        linear_grads = errors[batch.owners] * batch.values["value"]
        pairwise_grads = (sums.take(batch.owners, axis=0) - terms).T * linear_grads
        gradients = (
            errors.sum(keepdims=True),
            np.bincount(inverse_idx, linear_grads),
            np.column_stack(
                [np.bincount(inverse_idx, factor) for factor in pairwise_grads]
            ),
        )
        indices = ([0], active_features, active_features)
        for param, accumulator, rows, gradient in zip(
            parameters, accumulators, indices, gradients
        ):
            gradient = gradient + config.penalty * param[rows]
            accumulator[rows] += gradient**2
            param[rows] -= config.learning_rate * gradient / np.sqrt(accumulator[rows])
