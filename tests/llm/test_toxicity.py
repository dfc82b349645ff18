"""Toxicity classifier tests. The insulting texts are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from boreline.llm import queries
from boreline.llm.string_kernel import SubsequenceKernel
from boreline.llm.toxicity import TrainingConfig, fit_toxicity
from tests.llm.support import index_by_id, documents, generate_text, table

INSULTS = ["blockhead", "numbskull", "dimwit"]
LABEL_SCHEMA = {"doc_id": pa.int64(), "text": pa.string(), "toxic": pa.int32()}


def make_labelled_docs(spark, rows):
    """Build document and label DataFrames from (text, label) pairs, including a null and a duplicate ID."""
    ids = [None, 1, *range(1, len(rows) - 1)]
    labelled_rows = [(doc_id, *row) for doc_id, row in zip(ids, rows, strict=True)]
    return documents(spark, [row[:2] for row in labelled_rows]), table(
        spark, labelled_rows, **LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    clean_rows = [(f"{generate_text(seed, 12)}.", 0) for seed in range(300)]
    toxic_rows = [
        (
            f"{generate_text(seed, 5)} {rng.choice(INSULTS)} {generate_text(-seed, 4)}.",
            1,
        )
        for seed in range(300, 360)
    ]
    edge_case_rows = [(None, 1), ("", 0), ("dimwit", None), *toxic_rows[:3]]
    return fit_toxicity(
        *make_labelled_docs(spark, clean_rows + toxic_rows + edge_case_rows),
        TrainingConfig(steps=2),
    )


def scores(spark, model, texts):
    return [
        row
        for _, row in sorted(
            index_by_id(model.score(documents(spark, enumerate(texts)))).items()
        )
    ]


def test_kernel_equals_sum_over_shared_subsequences():
    kernel = SubsequenceKernel()
    words = ["dimwit", "dimmwit", "banana", "a", "witty"]

    def compute_reference_features(word):
        occurrences, padded = [], f" {word} "
        for indices in (
            combination
            for length in kernel.lengths
            for combination in combinations(range(len(padded)), length)
        ):
            if (gaps := indices[-1] - indices[0] + 1 - len(indices)) <= kernel.max_gaps:
                occurrences.append(
                    ("".join(padded[i] for i in indices), kernel.decay**gaps)
                )
        weights = Counter()
        norm = np.sqrt(sum(weight**2 for _, weight in occurrences))
        for subsequence, weight in occurrences:
            weights[subsequence] += weight / norm
        return weights

    reference_features = [compute_reference_features(word) for word in words]
    expected = [
        [sum(left[key] * right[key] for key in left) for right in reference_features]
        for left in reference_features
    ]
    _, feature_matrix = kernel.features(pa.array(words))
    np.testing.assert_allclose(feature_matrix.T @ feature_matrix, expected, atol=1e-5)


def test_held_out_f1_score(spark, data_root):
    result = queries.toxicity(spark, str(data_root / "sf0.01")).toPandas()
    assert len(result) == queries.read_corpus(spark, data_root / "sf0.01").count()
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.5)).all()
    )
    held_out = result[result.held_out].merge(
        queries.read_corpus(spark, data_root / "sf0.01", "labels").toPandas()
    )
    assert (
        2
        * (held_out.predicted & held_out.toxic).sum()
        / (held_out.predicted.sum() + held_out.toxic.sum())
        >= 0.85
    )


def test_flags_obfuscated_insults_but_not_clean_text(spark, model):
    obfuscated_insults = [
        "DIMWIT!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "er,dimwit",
        "numb-skull",
    ]
    obfuscated_insults += ["dimmwit", "nuxmbskull", "blockheads"]
    predictions = scores(
        spark, model, [f"the ing {word} shou" for word in obfuscated_insults]
    )
    assert [
        word
        for word, row in zip(obfuscated_insults, predictions, strict=True)
        if not row.predicted
    ] == []
    assert predictions[1].worst_word == "dimwit"
    assert not any(
        row.predicted
        for row in scores(
            spark, model, [generate_text(seed, 80) for seed in range(1000, 1050)]
        )
    )


def test_scores_long_text_without_truncation(spark, model):
    clean, toxic = scores(
        spark, model, [generate_text(5, 200_000), f"{generate_text(5, 200_000)} dimwit"]
    )
    assert (
        toxic.worst_word == "dimwit"
        and toxic.score > clean.score
        and not clean.predicted
    )


def test_texts_without_letters_score_zero(spark, model):
    assert [row[1:] for row in scores(spark, model, [None, "", "1 2 3 !"])] == [
        (0.0, 0, None)
    ] * 3


def test_model_trained_on_single_class_scores_zero(spark):
    model = fit_toxicity(
        *make_labelled_docs(spark, [("other", 1), ("fine", 0), ("fine", 1)])
    )
    assert [row[1:] for row in scores(spark, model, ["fine"])] == [(0.0, 0, None)]
