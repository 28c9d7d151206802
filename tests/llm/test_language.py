from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from keepline.llm import language, queries
from tests.llm.support import documents
from tests.support import data_folder


@pytest.fixture(scope="module")
def labelled(spark):
    return queries.read_table(spark, data_folder("sf0.001"), "documents")


@pytest.fixture(scope="module")
def model(labelled):
    return language.fit(labelled, steps=200)


def test_held_out_accuracy(spark):
    folder = data_folder("sf0.01")
    docs = queries.read_table(spark, folder, "documents")
    rows = queries.identify_languages(spark, folder).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = [rng.normal(size=(width, 257, 2)) for width in (1, 3)]
    network = language.ByteCNN(filters, rng.normal(size=(4, 3)) / 5, np.zeros(3))
    windows = rng.integers(0, 6, (5, 9))
    labels = rng.integers(0, 3, 5)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for weights, gradient in zip(
        [*filters, network.dense, network.bias], network.gradients(windows, labels)
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        weights[index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.05
        )
        weights[index] -= 1e-3


def test_prediction_uses_full_text_not_just_prefix(spark, labelled, model):
    rows = labelled.collect()
    texts = {
        lang: " ".join(row.text for row in rows if row.lang == lang)
        for lang in ("de", "fr")
    }
    mixed_df = documents(spark, [texts["de"][:20_000] + texts["fr"] * 10])
    assert language.predict_language(mixed_df, model).first().lang_pred == "fr"


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark, model):
    docs = documents(
        spark, [None, "", "12 !?\n", "語", "é", "é"], [None] * 6
    ).withColumn("lang_pred", lit(1))
    predictions = [
        (row.lang_pred, row.lang_score)
        for row in language.predict_language(docs, model).collect()
    ]
    assert (
        predictions[:3] == [("und", 0.0)] * 3
        and predictions[3][0] in model.languages
        and predictions[4] == predictions[5]
    )
    assert language.filter_by_language_score(docs, model, min_score=0).count() == 3
    assert language.predict_language(docs.limit(0), model).count() == 0


def test_model_fit_without_labels_rejects_only_texts_without_letters(spark):
    docs = documents(spark, ["text", "1"]).withColumn("lang", lit(None).cast("string"))
    assert [
        (row.text, row.lang_pred)
        for row in language.filter_by_language_score(docs, language.fit(docs)).collect()
    ] == [("text", "und")]


def test_model_is_independent_of_partitioning(labelled):
    first, second = (
        language.fit(
            labelled.repartition(num_partitions), texts_per_language=9, steps=5
        )
        for num_partitions in (1, 5)
    )
    assert np.array_equal(first.network.dense, second.network.dense)


def test_predictions_match_reference_forward_pass(spark, labelled, model):
    def predict_window(window: list[int]) -> np.ndarray:
        pooled = []
        for weights in model.network.filters:
            positions = range(len(window) - len(weights) + 1)
            activations = [
                sum(table[window[i + offset]] for offset, table in enumerate(weights))
                for i in positions
            ]
            pooled += list(np.maximum(np.max(activations, axis=0), 0))
        exp_logits = np.exp(
            np.float64(pooled) @ model.network.dense + model.network.bias
        )
        return exp_logits / exp_logits.sum()

    texts = [row.text for row in labelled.take(6)]
    texts += [texts[0] + texts[3], "Éa"]
    for text, row in zip(
        texts, language.predict_language(documents(spark, texts), model).collect()
    ):
        data = list(text.lower().encode())
        chunks = [data[start : start + 128] for start in range(0, len(data), 128)]
        mean = sum(
            len(chunk) * predict_window(chunk + [256] * (128 - len(chunk)))
            for chunk in chunks
        ) / len(data)
        assert (row.lang_pred, row.lang_score) == (
            model.languages[mean.argmax()],
            pytest.approx(mean.max(), abs=1e-5),
        )


def test_training_samples_all_parts_of_long_text(spark):
    # Two synthetic languages with one text each, in which every letter appears in a single contiguous run.
    alphabets = {"first": "acegikmo", "second": "bdfhjlnp"}
    texts = [
        "".join(letter * 5_000 for letter in letters) for letters in alphabets.values()
    ]
    docs = documents(spark, texts).withColumn(
        "lang", lit(list(alphabets))[col("doc_id").cast("int")]
    )
    test_df = documents(
        spark, [letter * 128 for letters in alphabets.values() for letter in letters]
    )
    predictions = language.predict_language(
        test_df, language.fit(docs, steps=100)
    ).collect()
    assert [row.lang_pred for row in predictions] == ["first"] * 8 + ["second"] * 8


def test_tie_resolves_to_first_language(spark, model):
    uniform_network = language.ByteCNN(
        model.network.filters, 0 * model.network.dense, 0 * model.network.bias
    )
    row = language.predict_language(
        documents(spark, ["text"]),
        language.LanguageIdModel(model.languages, uniform_network),
    ).first()
    assert (row.lang_pred, row.lang_score) == (min(model.languages), 0.25)
