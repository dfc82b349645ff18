import hashlib
import random

import pytest

from boreline.llm import queries
from boreline.llm.substring_dedup import remove_duplicate_spans
from tests.llm.support import index_by_id, documents, generate_text, split_words


def deduplicate_brute_force(texts, window):
    """Return each document's words after removing previously seen n-grams, scanning in ID order."""
    seen, retained_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return retained_words


def assert_matches_brute_force(spark, texts, window):
    rows_by_id = index_by_id(
        remove_duplicate_spans(documents(spark, texts.items()), window)
    )
    assert {
        doc_id: split_words(row.text) for doc_id, row in rows_by_id.items()
    } == deduplicate_brute_force(texts, window)
    for doc_id, row in rows_by_id.items():
        assert row.n_words == len(split_words(texts[doc_id]))
        assert (
            row.n_removed
            == sum(span.length for span in row.repeats)
            == row.n_words - len(split_words(row.text))
        )


def test_query_matches_brute_force(spark, data_root):
    texts = {
        row.doc_id: row.text
        for row in queries.read_corpus(spark, data_root / "sf0.01").collect()
    }
    rows_by_id = index_by_id(queries.substring_dedup(spark, str(data_root / "sf0.01")))
    retained_words = deduplicate_brute_force(texts, 20)
    expected_digests = {
        doc_id: hashlib.sha256(" ".join(words).encode()).hexdigest()
        for doc_id, words in retained_words.items()
    }
    assert {
        doc_id: row.kept_sha256 for doc_id, row in rows_by_id.items()
    } == expected_digests


@pytest.mark.parametrize("window", [1, 2, 5, 8])
def test_matches_brute_force_on_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = {
        i - 20: " ".join(rng.choices("abc", k=rng.randint(0, 90))) for i in range(60)
    }
    assert_matches_brute_force(spark, texts, window)


def test_removes_duplicate_spans_at_every_alignment_without_broadcast_joins(strained):
    texts = {
        0: None,
        1: "",
        2: " \n",
        3: "la " * 500,
        4: generate_text(1, 60_000),
        2**62: generate_text(1, 60_000)[200_000:],
    }
    for shift in range(100):
        span_text = " ".join(f"p{shift}w{i}" for i in range(19 + shift % 3))
        texts[100 + shift] = (
            f"{generate_text(shift + 10, shift % 10)} {span_text} {generate_text(999, 30)}"
        )
        texts[300 + shift] = (
            f"{generate_text(shift + 200, shift // 10)}\n"
            + span_text.replace(" ", " \t\x0b")
        )
    assert_matches_brute_force(strained, texts, 20)


def test_preserves_whitespace_in_remaining_text(spark):
    rows_by_id = index_by_id(
        remove_duplicate_spans(
            documents(spark, [(1, "a b c d"), (2, " é\n\na b  c d\ty\tB c d b c d\n")]),
            3,
        )
    )
    assert rows_by_id[1].text == "a b c d"
    assert (rows_by_id[2].text, rows_by_id[2].repeats) == (
        " é\n\ny\tB c d ",
        [(1, 4), (9, 3)],
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    result = remove_duplicate_spans(
        documents(spark, [(5, "a b c"), (5, "a b c"), (None, "a b c d"), (5, "x y")]), 3
    ).collect()
    assert sorted((row.text, row.doc_id) for row in result) == [
        ("a b c", 5),
        ("a b c", 5),
        ("d", None),
        ("x y", 5),
    ]
