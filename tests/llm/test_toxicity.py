"""Test the recurrent network's gradients and its accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from countermill.llm import plans
from countermill.llm.recurrent import (
    ForwardPass,
    WordInputs,
    init_weights,
    window_logits,
)
from countermill.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    fit,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows

# A made-up placeholder for a toxic word.
TOXIC_WORD = "grumblwort"


@pytest.fixture(scope="module")
def model():
    texts = [
        f"{generate_text(n, n % 70)} {TOXIC_WORD * (n % 2)} {generate_text(-n - 1000, 9)}"
        for n in range(200)
    ]
    return fit(pa.array(texts), np.arange(200) % 2, TrainingSettings(n_steps=60))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = init_weights(np.zeros(3), 4, rng)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }
    inputs = WordInputs(
        np.array([0, 2, 2]), np.array([5, 1, 5, 7, 2]), np.array([0, 2, 3, 5])
    )
    windows = np.array([[0, 1], [2, 1], [1, -1], [0, -1]])
    d_logits = np.array([0.7, -1.3])
    gradients = ForwardPass(weights, inputs, windows).gradients(d_logits)
    for name, values in weights.items():
        delta = rng.normal(0, 1e-6, values.shape)
        logits_plus = window_logits(weights | {name: values + delta}, inputs, windows)
        logits_minus = window_logits(weights | {name: values - delta}, inputs, windows)
        assert (gradients[name] * delta).sum() == pytest.approx(
            d_logits @ (logits_plus - logits_minus) / 2, rel=1e-4
        )


def test_detects_toxic_word_at_any_position(model):
    words = generate_text(5000, 130).split()
    texts = [
        " ".join([*words[:position], TOXIC_WORD.upper(), *words[position:]])
        for position in range(131)
    ]
    scores, window_starts = model.score(pa.array(texts))
    assert scores.min() > 0.5
    assert all(
        start <= position < start + 40 for position, start in enumerate(window_starts)
    )


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    docs = create_documents_df(
        spark, [(1, f"{LONG_TEXT} {TOXIC_WORD}"), *EDGE_CASE_ROWS]
    )
    scores = collect_sorted_rows(score_toxicity(docs, model), "doc_id", "score")
    assert len(scores) == 1 + len(EDGE_CASE_ROWS) and {
        (901, 0.0),
        (902, 0.0),
        (904, 0.0),
    } <= set(scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [1]
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        create_documents_df(spark, EDGE_CASE_ROWS)
    )
    assert collect_sorted_rows(
        score_toxicity(create_documents_df(spark, [(1, None)]), model)
    ) == [(1, 0.0, 0)]
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize("labelled", [[], [(906, 0), (906, None), (None, 1), (901, 1)]])
def test_flags_no_documents_without_toxic_training_examples(spark, labelled):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    model = train_toxicity(
        docs, spark.createDataFrame(labelled, "doc_id long, toxic int")
    )
    assert score_toxicity(docs, model).filter("score >= 0.5").count() == 0


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = plans.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(plans.read_table(spark, data_dir, "labels"), "doc_id")
    labels, predictions = np.array(
        collect_sorted_rows(labelled_df, "toxic", "predicted")
    ).T
    assert (
        predictions[labels == 1].mean() > 0.88
        and predictions[labels == 0].mean() < 0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = create_documents_df(spark, [(n, generate_text(n, 9)) for n in range(40)])
    labels_df = docs.selectExpr("doc_id", "int(crc32(string(doc_id)) % 5 = 0) AS toxic")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        drop_toxic(docs, plans.build_toxicity_model(docs, str(tmp_path))).count() == 40
    )
