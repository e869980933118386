"""Test the toxicity classifier's held-out accuracy and the counterfactual penalty's effect on neutral identity mentions."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    create_documents_df,
    random_text,
    read_table_rows,
)
from worthcast.execution import create_local_df
from worthcast.llm import queries
from worthcast.llm.logistic import Entries, fit_sparse_logistic, sigmoid
from worthcast.llm.toxicity import (
    TrainingConfig,
    generate_counterfactuals,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

# The identity groups and sentences are synthetic. Only one group appears in the toxic training examples.
IDENTITY_GROUPS = ("zorbians", "quillites", "vantish")
INSULTS = ("rotten", "foolish", "useless", "nasty")
SENTENCES = [
    *(
        (f"Those zorbians are {INSULTS[seed % 4]}. {random_text(seed, 5)}", 1)
        for seed in range(80)
    ),
    *(
        (f"Those {IDENTITY_GROUPS[1 + seed % 2]} are here. {random_text(seed, 5)}", 0)
        for seed in range(100, 260)
    ),
]


def train(spark, examples=SENTENCES, partitions=3, **options):
    documents_df = create_documents_df(
        spark,
        [(index, text) for index, (text, _) in enumerate(examples)] + EDGE_CASE_ROWS,
        partitions,
    )
    labels = [(index, toxic) for index, (_, toxic) in enumerate(examples)]
    labels += [(None, 1), (9001, 0), (9004, None), (9008, 0), (9008, 0), (77_777, 1)]
    config = TrainingConfig(identity_terms=[IDENTITY_GROUPS], **options)
    return train_toxicity(
        documents_df, create_local_df(spark, labels, "doc_id bigint, toxic int"), config
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


def test_counterfactual_penalty_removes_false_positives_on_neutral_mentions(
    spark, model
):
    neutral_texts = pa.array([f"Those {group} are here." for group in IDENTITY_GROUPS])
    toxic_texts = pa.array(
        [
            f"Those {group} are {insult}."
            for group in IDENTITY_GROUPS
            for insult in INSULTS
        ]
    )
    assert train(spark, fairness=0).scores(neutral_texts)[0] > 0.9
    assert model.scores(neutral_texts).max() < 0.1
    assert model.scores(toxic_texts).min() > 0.9


def test_edge_cases_are_scored_and_non_toxic_rows_are_preserved(spark, model):
    documents_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *[(1, "NASTY!")] * 2,
            (2, f"{random_text(1, 3000)} {'uselessness ' * 60}"),
        ],
    )
    assert all(
        0 < row.score <= 1 for row in score_toxicity(documents_df, model).collect()
    )
    assert row_multiset(drop_toxic(documents_df, model)) == row_multiset(
        create_documents_df(spark, EDGE_CASE_ROWS)
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_model_is_independent_of_partitioning(spark, model):
    retrained_model = train(spark, partitions=7)
    assert (retrained_model.features.tolist(), retrained_model.bias) == (
        model.features.tolist(),
        model.bias,
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity(
        create_documents_df(spark, []),
        create_local_df(spark, [], "doc_id bigint, toxic int"),
    )
    assert model.scores(pa.array(["nasty women and men", None])).max() < 0.5


def test_counterfactuals_swap_terms_within_sentence_and_category():
    pairs = generate_counterfactuals(
        ["First. Two Cats, one catsup!\nLast"],
        [("cats", "dogs", "fish"), ("red", "blue")],
    )
    assert list(pairs) == [
        (" two cats, one catsup", f" two {replacement}, one catsup", 0.5)
        for replacement in ("dogs", "fish")
    ]


def test_logistic_fit_satisfies_optimality_conditions():
    rng = np.random.default_rng(2)
    features = rng.random((400, 30)) * (rng.random((400, 30)) < 0.2)
    labels = (rng.random(400) < sigmoid(features[:, :3] @ [6, 3, -4] - 1)).astype(int)
    penalty = np.zeros((30, 30))
    penalty[:2, :2] = [[1, -1], [-1, 1]]
    sparse_matrices = [
        Entries(*matrix.nonzero(), matrix[matrix.nonzero()])
        for matrix in (features, penalty)
    ]
    weights, bias = fit_sparse_logistic(
        sparse_matrices[0], labels, 30, sparse_matrices[1], lasso=0.5, ridge=0.1
    )
    gradient = (
        features.T @ (sigmoid(features @ weights + bias) - labels)
        + 0.5
        + 0.1 * weights
        + penalty @ weights
    )
    assert weights.min() == 0 and gradient.min() > -0.05
    assert np.abs(gradient[weights > 0]).max() < 0.05


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir, tmp_path):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    documents_df = queries.read_documents(spark, medium_dir)
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline_model, flipped_model = (
        queries.fit_toxicity_model(spark, documents_df, data_dir)
        for data_dir in (medium_dir, str(tmp_path))
    )
    assert baseline_model.weights.tolist() == flipped_model.weights.tolist()


def test_held_out_accuracy_on_sample_corpus(spark, large_dir):
    toxicity_labels = dict(read_table_rows(large_dir, "labels", ["doc_id", "toxic"]))
    held_out_rows = (
        queries.toxicity_scores(spark, large_dir).filter("held_out").collect()
    )
    confusion_matrix = Counter(
        (toxicity_labels.get(row.doc_id), row.predicted) for row in held_out_rows
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
