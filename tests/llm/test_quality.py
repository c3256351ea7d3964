from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, generate_text
from tillhouse.llm import attention
from tillhouse.llm.quality import (
    PASSAGE_WORDS,
    extract_passage_features,
    fit_quality_model,
)

LABEL_SCHEMA = "doc_id long, quality int"


def document(rng: Random, num_passages: int, corrupt_index: int | None) -> str:
    """Generate synthetic text, corrupting the passage at ``corrupt_index`` if given."""
    passages = [generate_text(rng, PASSAGE_WORDS) for _ in range(num_passages)]
    if corrupt_index is not None:
        passages[corrupt_index] = passages[corrupt_index].upper().replace(" ", "$$ ")
    return " ".join(passages)


def corpus(seed: int, num_docs: int) -> tuple[list[str], list[int | None]]:
    rng = Random(seed)
    sizes = [rng.randint(1, 12) for _ in range(num_docs)]
    corrupt_indices = [
        rng.randrange(size) if rng.random() < 0.4 else None for size in sizes
    ]
    return [
        document(rng, *args) for args in zip(sizes, corrupt_indices)
    ], corrupt_indices


def assess_texts(spark, model, texts) -> list:
    docs = documents(spark, enumerate(texts))
    return [
        result
        for _, result in sorted(docs.select("doc_id", model.assess("text")).collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, corrupt_indices = corpus(14, 400)
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "nameless"),
        (-1, None),
        (-2, "unlabelled"),
    ]
    labels = [
        (doc_id, int(index is None)) for doc_id, index in enumerate(corrupt_indices)
    ]
    labels += [labels[1], (None, 1), (-1, 0), (-1, 1), (-2, None), (-3, 1)]
    docs = documents(spark, rows)
    labels = documents(spark, labels, LABEL_SCHEMA)
    return fit_quality_model(docs, labels, sample_documents=350, sample_passages=2000)


def test_model_learns_to_locate_corrupt_passage_from_document_labels(spark, model):
    texts, corrupt_indices = corpus(15, 150)
    results = assess_texts(spark, model, texts)
    assert [result.score >= 0.5 for result in results] == [
        index is None for index in corrupt_indices
    ]
    for result, index in zip(results, corrupt_indices):
        assert sum(result.attention) == pytest.approx(1, abs=1e-5)
        assert index is None or np.argmax(result.attention) == index


def test_last_passage_of_long_text_affects_score(spark, model):
    clean, corrupt = assess_texts(
        spark, model, [document(Random(16), 100, n) for n in (None, 99)]
    )
    assert np.argmax(corrupt.attention) == 99
    assert corrupt.score < clean.score


def test_scores_null_empty_blank_and_long_texts(spark, model):
    null, empty, blank, long = assess_texts(
        spark, model, [None, "", " \n", "word " * 640_000]
    )
    assert null == empty and len(long.attention) == 10_000
    assert all(0 <= result.score <= 1 for result in (empty, blank, long))
    assert assess_texts(spark, model, []) == []


def test_long_labelled_texts_do_not_dominate_training_sample(spark):
    texts, corrupt_indices = corpus(14, 300)
    labels = [int(index is None) for index in corrupt_indices]
    docs = documents(spark, enumerate(texts + ["a " * PASSAGE_WORDS * 2001] * 30))
    labels_df = documents(spark, enumerate(labels + [0] * 30), LABEL_SCHEMA)
    model = fit_quality_model(docs, labels_df, sample_passages=2000)

    texts, corrupt_indices = corpus(15, 150)
    predictions = [result.score >= 0.5 for result in assess_texts(spark, model, texts)]
    assert predictions == [index is None for index in corrupt_indices]


def test_score_defaults_to_half_without_labels(spark):
    model = fit_quality_model(documents(spark, []), documents(spark, [], LABEL_SCHEMA))
    assert assess_texts(spark, model, ["any text"]) == [(0.5, [1])]


def test_features_are_independent_of_batching():
    texts = [
        "",
        " a a",
        "a a a a b ",
        "\n",
        generate_text(Random(17), 200),
        "a a a a b ",
    ]
    batched, _ = extract_passage_features(pa.array(texts), PASSAGE_WORDS)
    unbatched = [
        extract_passage_features(pa.array([text]), PASSAGE_WORDS)[0] for text in texts
    ]
    assert np.array_equal(batched, np.concatenate(unbatched))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(18)
    layers = attention.init_layers(4, 3, rng)._replace(
        classifier=rng.normal(size=(4, 1))
    )
    features = rng.normal(size=(7, 4))
    bounds = np.array([0, 1, 4, 7])
    labels = np.array([1, 0, 1])

    def compute_perturbed_loss(layer: np.ndarray, index: tuple, delta: float) -> float:
        layer[index] += delta
        scores = attention.forward(layers, features, bounds).scores
        layer[index] -= delta
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for layer, gradients in zip(
        layers, attention.compute_gradients(layers, features, bounds, labels)
    ):
        for index in np.ndindex(layer.shape):
            expected = (
                compute_perturbed_loss(layer, index, 1e-6)
                - compute_perturbed_loss(layer, index, -1e-6)
            ) / 2e-6
            assert gradients[index] == pytest.approx(expected, abs=1e-6)
