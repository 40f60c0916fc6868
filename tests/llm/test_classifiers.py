"""The low-quality texts and insults in these tests are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollbook.llm import quality, toxicity
from rollbook.llm.documents import with_score
from rollbook.llm.training import TrainingExamples, sample_examples
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    sort_rows,
    generate_words,
    generate_sentence,
)
from tests.support import table, collect_tuples

INSULTS = ["grobnik", "snarfle", "twerpish", "zob"]


def junk(random, words):
    uppercased = [f"{word.upper()}!!" for word in words]
    repeated = [word for word in words[:4] for _ in range(15)]
    return random.choice([uppercased, repeated, [f"{word} |" for word in words]])


def insulting(random, words):
    for insult in random.choices(INSULTS, k=2):
        words.insert(
            random.randrange(len(words)), random.choice([insult, f"{insult.title()},"])
        )
    return words


def make_examples(seed, corrupt, corrupted_label, count=240):
    random = Random(seed)
    texts = [
        generate_words(random, random.randrange(20, 200), vocabulary=800)
        for _ in range(count)
    ]
    texts[::4] = [corrupt(random, words) for words in texts[::4]]
    return TrainingExamples(
        pa.array(map(" ".join, texts)),
        np.where(np.arange(count) % 4, 1 - corrupted_label, corrupted_label),
    )


@pytest.fixture(scope="module")
def quality_model():
    return quality.fit(make_examples(1, junk, 0))


@pytest.fixture(scope="module")
def toxicity_model():
    return toxicity.fit(make_examples(1, insulting, 1))


def test_quality_model_classifies_held_out_texts(quality_model):
    held_out = make_examples(2, junk, 0)
    assert ((quality_model(held_out.texts) >= 0.5) == held_out.labels).all()


def test_extracts_word_and_character_ngram_features():
    features = quality.extract_features(pa.array(["où abcd où"]))
    # " où", "où " and " où "; then four 3-grams, three 4-grams and two 5-grams of " abcd ".
    assert np.bincount(features.owners).tolist() == [1 + 3, 1 + 9]
    assert features.words.tolist() == [0, 1, 0] and len(set(features.pair_buckets)) == 3


def test_batch_scores_match_per_text_feature_averaging(quality_model):
    texts = pa.array([text or "" for _, text in EDGE_CASE_ROWS])
    features = (quality.feature_weights(texts[i : i + 1]) for i in range(len(texts)))
    logits = [
        quality_model.bucket_logits[:, buckets] @ weights + quality_model.bias
        for buckets, weights in features
    ]
    assert quality_model(texts) == pytest.approx(
        quality.softmax(np.array(logits))[:, 1], abs=1e-4
    )


def test_toxicity_model_classifies_held_out_texts(toxicity_model):
    held_out = make_examples(2, insulting, 1)
    assert ((toxicity_model(held_out.texts) >= 0.5) == held_out.labels).all()


def test_only_window_with_insult_compresses_better_with_toxic_dictionary(
    toxicity_model,
):
    words = generate_words(Random(3), 63)
    text = pa.array([" ".join([*words[:40], "GROBNIK!", *words[40:]])])
    (savings,) = toxicity_model.dictionaries.savings(
        toxicity.encode_words(text, toxicity_model.folding)
    )
    assert (savings >= 9).tolist() == [False, False, True, False]


def test_detects_toxic_paragraph_at_end_of_long_text(toxicity_model):
    clean_text = generate_sentence(5, 100_000)
    toxic_paragraph = " ".join(INSULTS * 5)
    assert (
        toxicity_model(pa.array([clean_text, f"{clean_text} {toxic_paragraph}", ""]))
        >= 0.5
    ).tolist() == [False, True, False]


@pytest.mark.parametrize("name", ["quality_model", "toxicity_model"])
def test_edge_case_rows_are_scored_independently(spark, request, name):
    model = request.getfixturevalue(name)
    docs = documents(spark, EDGE_CASE_ROWS)
    scored = with_score(docs.withColumn("score", F.lit("old")), model)
    per_row_scores = [
        (doc_id, model(pa.array([text or ""]))[0]) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, pytest.approx(score), int(score >= 0.5))
        for doc_id, score in sort_rows(per_row_scores)
    ]
    assert (
        sort_rows(scored.select("doc_id", "score", "predicted").collect()) == expected
    )
    assert all(0 <= score <= 1 for _, score in per_row_scores)
    assert_columns_preserved(scored, docs)


@pytest.mark.parametrize("fit", [quality.fit, toxicity.fit])
@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_empty_or_single_class_training_set_yields_constant_prediction(fit, labels):
    texts = pa.array(["", "some words"])
    scores = fit(TrainingExamples(texts[: len(labels)], np.array(labels, np.int32)))(
        texts
    )
    assert np.sign(scores - 0.5).tolist() == [2 * labels[0] - 1 if labels else 0] * 2


def test_sampling_respects_limits_and_ignores_invalid_labels(spark):
    docs = documents(
        spark,
        [*((doc_id, f"text {doc_id:05}") for doc_id in range(100)), *EDGE_CASE_ROWS],
    )
    valid_labels = [(doc_id, int(doc_id < 10)) for doc_id in range(100)]
    invalid_labels = [(None, 1), (5000, 1), (904, None), (905, 2), (906, 0), (906, 1)]

    def collect_sample(labels, max_documents, max_bytes):
        labels_df = table(spark, labels, "doc_id bigint, good int")
        return collect_tuples(
            sample_examples(docs, labels_df, "good", max_documents, max_bytes),
            "label",
            "text",
        )

    assert collect_sample(
        [*invalid_labels, (901, 1), (902, 1), (3, 0), (3, 0)], 100, 1000
    ) == [(0, "text 00003"), (1, "")]
    assert [label for label, _ in collect_sample(valid_labels, 40, 1000)] == [
        0
    ] * 20 + [1] * 10
    assert [
        label for label, _ in collect_sample([*valid_labels, (-907, 1)], 40, 110)
    ] == [0] * 5 + [1] * 5
