import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import SYLLABLES, documents, to_sorted_tuples, generate_text
from tillhouse.llm.language import (
    FEATURES,
    NGRAM_LENGTHS,
    count_ngrams,
    fit_language_model,
    spherical_kmeans,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_labelled_docs(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), weights=[6, 2, 1], k=count)
    return [
        (n, generate_text(rng, rng.randint(4, 300), lang), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_docs(9, 400)
    edge_cases = [
        *[rows[0]] * 100,
        (None, None, "zz"),
        (-1, "123", "zz"),
        (-2, "other words", None),
    ]
    edge_cases.append((-3, "key42", "zz"))
    return fit_language_model(
        documents(spark, rows + edge_cases, LABELLED_SCHEMA), sample_per_language=60
    )


def identify_languages(spark, model, texts) -> list:
    docs = documents(spark, enumerate(texts))
    return [
        result
        for _, result in sorted(docs.select("doc_id", model.identify("text")).collect())
    ]


def test_classifies_and_accepts_unseen_texts(spark, model):
    _, texts, languages = zip(*generate_labelled_docs(10, 300))
    results = identify_languages(spark, model, texts)
    assert Counter(model.languages) == dict.fromkeys(SYLLABLES, 4)
    assert tuple(result.lang_pred for result in results) == languages
    assert all(0 < result.score <= 1 and not result.rejected for result in results)


def test_prediction_uses_full_text(spark, model):
    rng = Random(11)
    (result,) = identify_languages(
        spark, model, [generate_text(rng, 2000) + generate_text(rng, 300_000, "cc")]
    )
    assert result.lang_pred == "cc"


def test_rejects_outliers_and_marks_texts_without_letters_undetermined(spark, model):
    noise = " ".join("".join(Random(n).choices("jwxqzfv", k=6)) for n in range(100))
    results = identify_languages(
        spark, model, ["Совсем другой язык " * 20, noise, None, "", "12 + 3 ½ 😀"]
    )
    assert all(result.rejected for result in results)
    assert all(result.lang_pred in SYLLABLES for result in results[:2])
    assert {(result.lang_pred, result.score) for result in results[2:]} == {("und", 0)}


def test_accepts_short_text_with_email_address(spark, model):
    # The email address is synthetic.
    (result,) = identify_languages(
        spark, model, ["Kami hato qzxwj.77@mvbf9.example.com nuri yora."]
    )
    assert (result.lang_pred, result.rejected) == ("aa", False)


def test_language_filter_preserves_columns_duplicates_and_null_ids(spark, model):
    text = generate_text(Random(12), 50)
    docs = documents(spark, [(1, text), (1, text), (None, text), (2, None)])
    assert model.accepted(docs).columns == docs.columns
    assert to_sorted_tuples(model.accepted(docs).select("doc_id").collect()) == [
        (1,),
        (1,),
        (None,),
    ]


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, [], LABELLED_SCHEMA))
    assert identify_languages(spark, model, ["word"]) == [("und", 0, True, 4)]
    assert identify_languages(spark, model, []) == []


def test_spherical_kmeans_separates_language_variants():
    rng = Random(13)
    texts = [generate_text(rng, 100, language) for language in ["aa"] * 9 + ["bb"] * 9]
    vectors = count_ngrams(pa.array(texts))[0].weighted(np.ones(FEATURES, np.float32))
    cluster_ids = list(vectors.times(spherical_kmeans(vectors, 2)).argmax(axis=1))
    assert cluster_ids in ([0] * 9 + [1] * 9, [1] * 9 + [0] * 9)


@given(st.lists(st.text("aBé日 1.\n", max_size=12), min_size=1, max_size=6))
def test_ngrams_are_counted_within_each_text(texts):
    ngram_counts, letter_counts = count_ngrams(pa.array(texts))
    for i, text in enumerate(texts):
        doc_slice = slice(*ngram_counts.bounds[i : i + 2])
        cleaned_text = re.sub("[aB1.]*1[aB1.]*", " ", text)
        normalized_text = re.sub(r"\W+", " ", f" {cleaned_text} ")
        assert ngram_counts.values[doc_slice].sum() == sum(
            max(0, len(normalized_text) - n + 1) for n in NGRAM_LENGTHS
        )
        assert list(ngram_counts.features[doc_slice]) == list(
            count_ngrams(pa.array([text]))[0].features
        )
        assert letter_counts[i] == sum(map(str.isalpha, cleaned_text))


def test_fit_raises_when_language_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="room for 256 languages"):
        fit_language_model(
            documents(spark, [(n, "word", str(n)) for n in range(257)], LABELLED_SCHEMA)
        )
