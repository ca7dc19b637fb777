"""Tests for the toxicity classifier on held-out labels and biased training data.

The abusive sentences are synthetic test data and refer to fictional groups.
"""

from __future__ import annotations

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from depotwatch.llm.queries import toxicity_scores
from depotwatch.llm.toxicity import (
    TrainingConfig,
    counterfactual_swaps,
    score_toxicity,
    train,
)
from tests.builders import make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    records,
    read_sample_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
TRAINING_CONFIG = TrainingConfig(identity_terms=[("elves", "orcs", "ents")])


def test_counterfactual_swaps_return_changed_terms():
    identity_terms = [("elves", "orcs"), ("ents", "hobbits")]
    swaps = counterfactual_swaps(
        "The Orcs sing. Nobody else does! Elves and ents", identity_terms
    )
    assert sorted(swaps) == [
        (["elves"], ["orcs"], 1),
        (["ents"], ["hobbi-", "hobbits"], 1),
        (["orcs"], ["elves"], 1),
    ]


def test_counterfactual_pairing_debiases_group_seen_only_in_toxic_texts(spark):
    insults = ["vile", "dumb", "foul", "gross"]
    toxic_texts = [f"all orcs are {insults[n % 4]} {n}" for n in range(60)]
    neutral_texts = [f"all {['elves', 'ents'][n % 2]} are here {n}" for n in range(200)]
    docs = make_documents_df(spark, enumerate(toxic_texts + neutral_texts))
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [
            (n, int(n < len(toxic_texts)))
            for n in range(len(toxic_texts + neutral_texts))
        ],
    )
    baseline_model, debiased_model = (
        train(docs, labels, replace(TRAINING_CONFIG, fairness=fairness))
        for fairness in (0, 1)
    )

    assert baseline_model.score("my friends are orcs") > 0.7
    assert debiased_model.score("my friends are orcs") == pytest.approx(
        debiased_model.score("my friends are elves"), abs=0.01
    )
    assert debiased_model.score("my friends are orcs") < 0.1
    assert (
        min(
            debiased_model.score(f"all {group} are vile") for group in ("orcs", "elves")
        )
        > 0.7
    )
    assert debiased_model.score(f"{make_random_text(1, 50_000)} vile") > 0.7


def test_multiple_word_forms_increase_score_except_for_identity_terms(spark):
    toxic_texts = [f"goblins here. goblinkind there {n}" for n in range(40)]
    neutral_texts = [
        f"{['goblins', 'goblinkind', 'hobbits'][n % 3]} here. there {n}"
        for n in range(300)
    ]
    docs = make_documents_df(spark, enumerate(toxic_texts + neutral_texts))
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [
            (n, int(n < len(toxic_texts)))
            for n in range(len(toxic_texts + neutral_texts))
        ],
    )
    baseline_model = train(docs, labels, TRAINING_CONFIG)
    assert (
        baseline_model.score("goblins. goblinry")
        > 0.7
        > baseline_model.score("goblins. goblins")
    )
    debiased_model = train(
        docs,
        labels,
        TrainingConfig(
            identity_terms=[("goblins", "hobbits"), ("goblinkind", "hobbitkind")]
        ),
    )
    assert debiased_model.score("goblins. goblinkind") == pytest.approx(
        debiased_model.score("hobbits. hobbitkind"), abs=0.1
    )
    assert "gobli+" not in debiased_model.weights


def test_training_on_edge_case_rows_is_independent_of_partitioning(spark):
    corpus = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20 + n, f"{make_random_text(n, 9)} {'vile' * (n % 2)}") for n in range(60)],
        (None, "x"),
    ]
    label_rows = [(doc_id, int("vile" in (text or ""))) for doc_id, text in corpus] + [
        (21, 0),
        (22, None),
        (999, 1),
    ]
    labels = make_df(spark, LABEL_SCHEMA, label_rows * 2)
    capped_config = replace(TRAINING_CONFIG, rows_per_label=25)
    model, repartitioned_model = (
        train(
            with_conflicting_columns(make_documents_df(spark, corpus * 2, n)),
            labels,
            capped_config,
        )
        for n in (1, 4)
    )
    assert model == repartitioned_model
    result = records(
        score_toxicity(
            with_conflicting_columns(make_documents_df(spark, corpus * 2)), model
        )
    )
    assert len(result) == 2 * len(corpus)
    assert all(
        row["predicted"] == ("vile" in (row["text"] or "")) and 0 <= row["score"] <= 1
        for row in result
    )


def test_handles_empty_inputs_and_single_class_labels(spark):
    docs = make_documents_df(spark, [(1, "a b"), (2, "a c")])
    assert train(make_documents_df(spark, []), make_df(spark, LABEL_SCHEMA, [])).score(
        "a"
    ) == pytest.approx(0.5)
    single_class_model = train(docs, make_df(spark, LABEL_SCHEMA, [(1, 0), (2, 0)]))
    assert single_class_model.score("a") == single_class_model.score("") < 0.5
    assert (
        records(score_toxicity(make_documents_df(spark, []), single_class_model)) == []
    )


def test_query_meets_precision_and_recall_targets_on_held_out_labels(spark, samples):
    ground_truth = {
        label["doc_id"]: label["toxic"]
        for label in read_sample_rows(samples / "sf0.1", "labels")
    }
    result = records(toxicity_scores(spark, str(samples / "sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in result
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in result)
    held_out_pairs = [
        (ground_truth[row["doc_id"]], row["predicted"])
        for row in result
        if row["held_out"] and row["doc_id"] in ground_truth
    ]
    y_true, y_pred = np.array(held_out_pairs, bool).T
    assert y_pred[y_true].mean() > 0.85 and y_true[y_pred].mean() > 0.95


def test_held_out_labels_do_not_affect_scores(spark, samples, tmp_path):
    labels = read_sample_rows(samples / "sf0.001", "labels")
    for label in labels:
        label["toxic"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 3 == 1
    schema = pq.read_schema(samples / "sf0.001" / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(labels, schema), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        samples / "sf0.001" / "documents.parquet"
    )
    assert rows(toxicity_scores(spark, str(tmp_path))) == rows(
        toxicity_scores(spark, str(samples / "sf0.001"))
    )
