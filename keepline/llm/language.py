"""Language identification with a byte-level convolutional neural network.

Filters of several widths are convolved over fixed-length windows of lower-cased UTF-8 bytes. The max-pooled
activations feed a softmax over the languages, and a text's probabilities are the length-weighted mean over all
its windows. The network is trained on a bounded sample, and inference does not require a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from keepline.llm.tables import (
    bounded_sample,
    make_temp_column_names,
    materialize_table,
)
from keepline.llm.workers import (
    make_arrow_udf,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (1, 2, 3, 5)
FILTERS_PER_WIDTH = 16

_PADDING_ID = 256
_INFERENCE_BATCH_SIZE = 32
_TRAINING_BATCH_SIZE = 64


def _to_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded byte windows and return them with each window's text index and unpadded length."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    byte_lengths = np.diff(offsets)
    window_counts = -(-byte_lengths // WINDOW_BYTES)
    windows = np.full((window_counts.sum(), WINDOW_BYTES), _PADDING_ID, np.int16)
    windows.ravel()[
        concat_ranges(
            lengths_to_offsets(window_counts)[:-1] * WINDOW_BYTES, byte_lengths
        )
    ] = data
    return (
        windows,
        np.repeat(np.arange(len(byte_lengths)), window_counts),
        (windows != _PADDING_ID).sum(axis=1),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ByteCNN:
    """Byte-level CNN with one ``[offset, byte, filter]`` weight array per filter width, followed by a dense layer.

    The input is one-hot encoded, so a convolution reduces to a sum of weight lookups, one per offset.
    """

    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Compute one feature map of shape ``[position, window, filter]`` for each filter width."""
        byte_ids = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for weights in self.filters:
            n_positions = len(byte_ids) - len(weights) + 1
            feature_map = weights[0].take(byte_ids[:n_positions], axis=0)
            for offset in range(1, len(weights)):
                feature_map += weights[offset].take(
                    byte_ids[offset : offset + n_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window."""
        pooled = np.empty((len(windows), len(self.dense)), np.float32)
        for batch_slice in iter_slices(len(windows), _INFERENCE_BATCH_SIZE):
            pooled[batch_slice] = np.hstack(
                [
                    feature_map.max(axis=0)
                    for feature_map in self.responses(windows[batch_slice])
                ]
            )
        return _softmax(
            (np.maximum(pooled, 0) @ self.dense + self.bias).astype(np.float64)
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy loss for each filter array, the dense weights and the bias."""
        feature_maps = self.responses(windows)
        hidden = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grad = _softmax(hidden @ self.dense + self.bias)
        logit_grad[np.arange(len(labels)), labels] -= 1
        logit_grad /= len(labels)
        pooled_grads = np.split(
            (logit_grad @ self.dense.T) * (hidden > 0), len(self.filters), axis=1
        )

        filter_grads = [np.zeros_like(weights) for weights in self.filters]
        for filter_grad, feature_map, pooled_grad in zip(
            filter_grads, feature_maps, pooled_grads
        ):
            # Max pooling backpropagates only to the bytes covered by each filter at its argmax position.
            max_positions = feature_map.argmax(axis=0)
            for offset in range(len(filter_grad)):
                byte_ids = np.take_along_axis(windows, max_positions + offset, axis=1)
                np.add.at(
                    filter_grad[offset],
                    (byte_ids, np.arange(filter_grad.shape[2])),
                    pooled_grad,
                )
        return [*filter_grads, hidden.T @ logit_grad, logit_grad.sum(axis=0)]


def train_network(
    windows: np.ndarray, labels: np.ndarray, n_classes: int, steps: int, seed: int
) -> ByteCNN:
    """Train a network with Adam, randomly truncating 25% of the windows so that it also handles short texts."""
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    network = ByteCNN(
        [
            init_weights(width, _PADDING_ID + 1, FILTERS_PER_WIDTH)
            for width in FILTER_WIDTHS
        ],
        init_weights(len(FILTER_WIDTHS) * FILTERS_PER_WIDTH, n_classes),
        np.zeros(n_classes, np.float32),
    )
    parameters = [*network.filters, network.dense, network.bias]
    first_moments = [np.zeros_like(p) for p in parameters]
    second_moments = [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=_TRAINING_BATCH_SIZE)
        truncate_mask = rng.random(_TRAINING_BATCH_SIZE) < 0.25
        lengths = np.where(
            truncate_mask,
            rng.integers(4, WINDOW_BYTES // 2, _TRAINING_BATCH_SIZE),
            WINDOW_BYTES,
        )
        batch = np.where(
            np.arange(WINDOW_BYTES) < lengths[:, None],
            windows[batch_indices],
            _PADDING_ID,
        )
        learning_rate = 0.02 * (1 - 0.9 * step / steps)
        gradients = network.gradients(batch, labels[batch_indices])
        for weights, m, v, gradient in zip(
            parameters, first_moments, second_moments, gradients
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weights -= (
                learning_rate
                * (m / (1 - 0.9**step))
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
    return network


@dataclass(frozen=True)
class LanguageIdModel:
    """A network and its language labels. A model fitted without usable training data has neither."""

    languages: list[str]
    network: ByteCNN | None

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its probability, breaking ties by code-point order."""
        windows, text_indices, lengths = _to_byte_windows(texts)
        weighted_probs = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            weighted_probs,
            text_indices,
            self.network.probabilities(windows) * lengths[:, None],
        )
        scores = weighted_probs.max(axis=1) / np.maximum(
            weighted_probs.sum(axis=1), 1e-300
        )
        predictions = pa.array(self.languages, pa.string()).take(
            weighted_probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["language", "score"]
        )


def _has_letter(text_col: str) -> Column:
    return coalesce(col(text_col).rlike(r"\p{L}"), lit(False))


def fit(
    labelled_docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 2_000,
    steps: int = 600,
    seed: int = 42,
) -> LanguageIdModel:
    """Train a model on at most ``texts_per_language`` distinct texts per language.

    Training windows are sampled from anywhere in those texts and extracted in Spark to avoid collecting full texts
    to the driver. Texts and offsets are chosen by text hash, so the result is independent of ids and partitioning.
    Rows with a null language or no letters in their text are ignored.
    """
    texts = labelled_docs.filter(_has_letter(text_col)).select(
        col(lang_col).cast("string").alias("language"), col(text_col).alias("text")
    )
    sample = materialize_table(
        bounded_sample(
            texts, texts_per_language, xxhash64("text", lit(seed)), per="language"
        )
    )
    if sample.rows == 0:
        return LanguageIdModel([], None)
    snippets = _sample_windows(
        sample.df, math.ceil(steps * _TRAINING_BATCH_SIZE / sample.rows), seed
    ).toArrow()
    snippets = snippets.sort_by([("language", "ascending"), ("lot", "ascending")])
    encoded_labels = snippets["language"].combine_chunks().dictionary_encode()
    windows, text_indices, _ = _to_byte_windows(snippets["cut"].combine_chunks())
    # Snippets are sliced by character and can span several byte windows, so keep only the first window of each.
    windows = windows[np.diff(text_indices, prepend=-1) > 0]
    languages = encoded_labels.dictionary.to_pylist()
    return LanguageIdModel(
        languages,
        train_network(
            windows, encoded_labels.indices.to_numpy(), len(languages), steps, seed
        ),
    )


def _sample_windows(texts: DataFrame, windows_per_text: int, seed: int) -> DataFrame:
    """Sample substrings at pseudo-random offsets. A window holds at least a quarter as many characters as bytes."""
    n_offsets = greatest(length("text") - WINDOW_BYTES // 4, lit(0)) + 1
    hashed_texts = texts.withColumns(
        {"hash": xxhash64("text", lit(seed)), "places": n_offsets}
    )
    samples = hashed_texts.withColumn(
        "draw", explode(sequence(lit(1), lit(windows_per_text)))
    )
    sample_hash = xxhash64("hash", "draw")
    snippet = substring(
        "text", (pmod(sample_hash, col("places")) + 1).cast("int"), WINDOW_BYTES
    )
    return samples.select("language", sample_hash.alias("lot"), snippet.alias("cut"))


def predict_language(
    docs: DataFrame, model: LanguageIdModel, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite ``lang_pred`` and its probability ``lang_score``, both computed from the full text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is
    untrained. All rows are preserved, including duplicates.
    """
    prediction = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    if model.network is not None:
        predict_udf = make_arrow_udf(
            docs.sparkSession, model.predict, "struct<language: string, score: double>"
        )
        prediction = when(_has_letter(text_col), predict_udf(col(text_col))).otherwise(
            prediction
        )
    [temp_col] = make_temp_column_names(docs, "guess")
    output_cols = {
        "lang_pred": col(temp_col)["language"],
        "lang_score": col(temp_col)["score"],
    }
    return docs.withColumn(temp_col, prediction).withColumns(output_cols).drop(temp_col)


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageIdModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep documents whose :func:`predict_language` score is at least ``min_score``.

    Texts without letters are always dropped. An untrained model cannot score the rest, so they are all kept.
    """
    scored_docs = predict_language(docs.filter(_has_letter(text_col)), model, text_col)
    return (
        scored_docs.filter(col("lang_score") >= min_score)
        if model.languages
        else scored_docs
    )
