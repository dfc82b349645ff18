"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from hypothesis import HealthCheck, settings

# Disable Hypothesis deadlines because Spark jobs from other tests run concurrently.
no_deadline = settings(
    max_examples=400,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)

SYLLABLES = {
    "en": ["th", "ing", "er", "the", "wh", "ly", "and", "ou", "sh", "ed"],
    "de": ["sch", "ung", "ein", "keit", "ver", "ü", "tz", "ach", "ß", "ge"],
    "fr": ["eau", "é", "oi", "ment", "que", "ç", "aux", "elle", "è", "tre"],
}

# Column names that the operators use internally.
CLASHING_NAMES = """block blocks content cut draw epoch fingerprint found held_out kept margin marks n_tokens node
rank row row_key score vector weight""".split()


def generate_text(seed, word_count, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from tuples of ID, text and, optionally, language and source."""
    full_rows = [
        (*row, *(None, None, "en", "web")[len(row) :], len(row[1] or ""))
        for row in rows
    ]
    string, int64 = pa.string(), pa.int64()
    return table(
        spark,
        full_rows,
        partitions,
        doc_id=int64,
        text=string,
        lang=string,
        source=string,
        n_chars=int64,
    )


def table(spark, rows, partitions=3, **types):
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def reference_components(ids, edges):
    """Map each ID to its connected component by propagating labels until convergence."""
    labels = {node: node for node in ids}
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def index_by_id(rows, key="doc_id"):
    collected = rows.collect()
    rows_by_id = {row[key]: row for row in collected}
    assert len(rows_by_id) == len(collected)
    return rows_by_id
