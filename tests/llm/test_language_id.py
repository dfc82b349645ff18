import numpy as np
import pyarrow as pa
import pytest

from boreline.llm import queries
from boreline.llm.columns import sanitize_text
from boreline.llm.language_id import (
    fit_language_filters,
    filter_by_language_score,
    hash_char_ngrams,
)
from tests.llm.support import SYLLABLES, index_by_id, documents, generate_text

TRAINING_ROWS = [
    (seed, generate_text(seed, 300, lang), lang)
    for seed in range(5)
    for lang in SYLLABLES
]
UNKNOWN_LANGUAGE_TEXT = "совсем другой язык которого никто здесь не учил " * 5


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_filters(
        documents(
            spark,
            [*TRAINING_ROWS, (None, None, "de"), (7, UNKNOWN_LANGUAGE_TEXT, None)],
        )
    )


def identify(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.identify(sanitize_text()).alias("found")
    )
    return [tuple(row.found) for _, row in sorted(index_by_id(predictions_df).items())]


def test_held_out_accuracy(spark, data_root):
    ground_truth_df = queries.read_corpus(spark, data_root / "sf0.01")
    result = (
        queries.language_id(spark, str(data_root / "sf0.01"))
        .join(ground_truth_df, "doc_id")
        .toPandas()
    )
    assert len(result) == ground_truth_df.count() and result.score.between(0, 1).all()
    assert 0.25 < result.held_out.mean() < 0.4
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98


def test_prediction_uses_full_text(spark, model):
    mixed_language_text = (
        generate_text(1, 2_000, "en") + " " + generate_text(2, 100_000, "de")
    )
    texts = [
        generate_text(50, 12, "en"),
        generate_text(51, 12, "de").upper(),
        generate_text(52, 12, "fr"),
        mixed_language_text,
    ]
    assert [lang for lang, _ in identify(spark, model, texts)] == [
        "en",
        "de",
        "fr",
        "de",
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    *no_letters, one_letter = identify(
        spark, model, [None, "", " \n", "12 + 3 = 15 🙂", "ж"]
    )
    assert no_letters == [("und", 0.0)] * 4
    assert one_letter[0] in model.languages == ("de", "en", "fr")


def test_corrects_for_false_positives_in_undersized_bloom_filter(spark):
    undersized_model = fit_language_filters(
        documents(spark, TRAINING_ROWS), cell_bits=10
    )
    ngram_hashes = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    observed_rates = np.unpackbits(
        undersized_model.masks(ngram_hashes), axis=1, bitorder="little"
    )[:, :3].mean(axis=0)
    assert observed_rates.min() > 0.2
    np.testing.assert_allclose(
        observed_rates, undersized_model.false_positive_rates, atol=0.02
    )
    noise = "".join(map(chr, np.random.default_rng(1).integers(0x4E00, 0x9000, 3000)))
    assert identify(spark, undersized_model, [noise])[0][1] < 0.1


def test_supports_more_than_eight_languages_without_false_negatives(spark):
    texts = [
        "".join(chr(0x4E00 + 20 * lang_index + i * i % 17) for i in range(200))
        for lang_index in range(11)
    ]
    multilingual_model = fit_language_filters(
        documents(spark, [(i, text, f"l{i:02d}") for i, text in enumerate(texts)])
    )
    for ngram_hashes, doc_indices in hash_char_ngrams(
        pa.array(texts), multilingual_model.orders
    ):
        bits = np.unpackbits(
            multilingual_model.masks(ngram_hashes), axis=1, bitorder="little"
        )
        assert bits[np.arange(len(ngram_hashes)), doc_indices].all()
    assert [lang for lang, _ in identify(spark, multilingual_model, texts)] == list(
        multilingual_model.languages
    )


def test_ties_select_first_language_and_empty_model_returns_undetermined(spark):
    tied_model = fit_language_filters(
        documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    )
    assert identify(spark, tied_model, ["same text"]) == [("a", 1.0)]
    assert identify(spark, fit_language_filters(documents(spark, [])), ["text"]) == [
        ("und", 0.0)
    ]


def test_filter_drops_only_documents_with_unknown_language_or_no_letters(spark, model):
    rows = [
        (0, generate_text(9, 20, "fr"), None),
        (0, generate_text(9, 20, "fr"), None),
        (1, UNKNOWN_LANGUAGE_TEXT),
        (2, None),
        (3, "42"),
    ]
    assert [
        row.doc_id
        for row in filter_by_language_score(documents(spark, rows), model).collect()
    ] == [0, 0]
