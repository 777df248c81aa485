from __future__ import annotations

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tableferry.llm import crf, queries
from tableferry.llm.quality import score_quality, train_quality_model
from tests.llm.corpora import (
    create_documents_df,
    read_input_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, create_df

LABEL_SCHEMA = "doc_id bigint, quality int"
RNG = np.random.default_rng(0)
FEATURES = RNG.normal(size=(7, 3))
PARAMETERS = RNG.normal(size=7)
OFFSETS = np.array([0, 4, 4, 5, 7])


def label_sequence_probabilities(
    parameters: np.ndarray, features: np.ndarray
) -> dict[tuple, float]:
    """Return the probability of every possible label sequence for one chain."""
    emission_scores = features @ parameters[4:]
    scores = {}
    for labels in product((0, 1), repeat=len(features)):
        transition_score = sum(
            parameters[2 * prev_label + label] for prev_label, label in pairwise(labels)
        )
        scores[labels] = np.exp(emission_scores @ labels + transition_score)
    return {labels: score / sum(scores.values()) for labels, score in scores.items()}


def generate_clean_text(seed: int, num_lines: int = 4) -> str:
    return "\n".join(
        f"{generate_text(10 * seed + n, 25).capitalize()}." for n in range(num_lines)
    )


def generate_corrupted_text(seed: int, num_lines: int = 4) -> str:
    """Generate deliberately corrupted text by inserting symbols between words."""
    return generate_clean_text(seed, num_lines).replace(" ", "### ")


def test_marginals_match_brute_force_enumeration():
    model = crf.LinearChainCRF(PARAMETERS[4:], 0.0, PARAMETERS[:4].reshape(2, 2))
    chains = (
        label_sequence_probabilities(PARAMETERS, FEATURES[start:end])
        for start, end in pairwise(OFFSETS)
    )
    expected = [
        sum(np.array(labels) * p for labels, p in chain.items()) for chain in chains
    ]
    assert model.marginals(FEATURES, OFFSETS) == pytest.approx(np.concatenate(expected))


def test_log_likelihood_gradient_matches_finite_differences():
    labels = np.array([1, 1, 0, 1, 0, 0, 1])

    def log_likelihood(parameters: np.ndarray) -> float:
        chain_slices = (slice(*bounds) for bounds in pairwise(OFFSETS))
        return sum(
            np.log(
                label_sequence_probabilities(parameters, FEATURES[s])[tuple(labels[s])]
            )
            for s in chain_slices
        )

    differences = [
        log_likelihood(PARAMETERS + h) - log_likelihood(PARAMETERS - h)
        for h in np.eye(7) * 1e-6
    ]
    actual = crf.gradient(PARAMETERS, FEATURES, labels, OFFSETS)
    assert actual == pytest.approx(np.array(differences) / 2e-6, abs=1e-6)


def test_document_score_is_length_weighted_mean_of_line_scores(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n, generate_clean_text(n) if n % 3 else generate_corrupted_text(n))
            for n in range(90)
        ],
    )
    labels_df = create_df(
        spark, LABEL_SCHEMA, *((n, int(n % 3 > 0)) for n in range(90))
    )
    model = train_quality_model(docs_df, labels_df, max_examples=60)
    mixed_text = f"{generate_clean_text(200, 6)}\n\n{generate_corrupted_text(201, 6)}"
    scored_row = score_quality(
        create_documents_df(spark, [(1, mixed_text)]), model
    ).first()
    assert [score > 0.5 for score in scored_row.line_scores] == [True] * 6 + [False] * 6
    lengths = [len(line.encode()) + 1 for line in mixed_text.split("\n") if line]
    assert scored_row.score == pytest.approx(
        np.average(scored_row.line_scores, weights=lengths)
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    valid_labels = [(1, 0), (2, 0), (5, 0), (8, 1), (10, 1), (2**40, 1)]
    edge_case_labels = [(8, 1), (9, 0), (9, 1), (11, None), (None, 0), (12345, 0)]
    model = train_quality_model(
        docs_df, create_df(spark, LABEL_SCHEMA, *valid_labels, *edge_case_labels)
    )
    baseline_model = train_quality_model(
        docs_df.repartition(2), create_df(spark, LABEL_SCHEMA, *valid_labels)
    )
    assert np.array_equal(model.weights, baseline_model.weights)

    scored_rows = score_quality(docs_df, model).collect()
    assert_rows_equal(
        ((row.doc_id, row.text) for row in scored_rows), make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 and row.start == "extra" for row in scored_rows)
    assert {row.score for row in scored_rows if not (row.text or "").strip()} == {0}


def test_empty_training_set_yields_neutral_scores(spark):
    model = train_quality_model(
        create_documents_df(spark, []), create_df(spark, LABEL_SCHEMA)
    )
    assert (
        score_quality(create_documents_df(spark, [(1, generate_clean_text(1))]), model)
        .first()
        .score
        == 0.5
    )
    assert score_quality(create_documents_df(spark, []), model).collect() == []


def test_held_out_recall_meets_per_class_thresholds(spark, given_dir):
    labels = dict(read_input_rows(given_dir, "labels", "doc_id", "quality"))
    scored_rows = queries.quality_scores(spark, given_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    for label in (0, 1):
        held_out = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert (
            np.mean([row.predicted == label for row in held_out]) >= (0.7, 0.95)[label]
        )


def test_held_out_labels_do_not_leak_into_training(spark, given_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{given_dir}/documents.parquet")
    flip_held_out_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df = spark.read.parquet(f"{given_dir}/labels.parquet").selectExpr(
        "doc_id", flip_held_out_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows_equal(
        *(
            queries.quality_scores(spark, data_dir)
            for data_dir in (str(tmp_path), given_dir)
        )
    )
