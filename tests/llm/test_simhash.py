import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from boreline.llm.selection import filter_kept_documents
from boreline.llm.simhash import (
    find_near_duplicates,
    link_fingerprints,
    build_bucket_masks,
)
from boreline.sources.scratch import write_snapshot
from tests.llm.support import (
    index_by_id,
    documents,
    lower_ascii,
    generate_text,
    reference_components,
    split_words,
    table,
)


def compute_reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def test_fingerprints_and_components_match_brute_force(spark):
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "One  TWO",
        "one\x0btwo",
        "É a b",
        "é a b",
        "a\xa0b c d",
        "a b c a b d",
    ]
    for seed in range(6):
        base_text = generate_text(seed, 400)
        texts += [
            base_text,
            base_text.upper(),
            *(
                f"{base_text} {generate_text(seed + extra_words, extra_words)}"
                for extra_words in (1, 3, 6, 12, 200)
            ),
        ]
    texts.append(generate_text(99, 40_000))
    fingerprints = dict(enumerate(map(compute_reference_simhash, texts)))
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 3
    ]
    assert any(fingerprints[src] != fingerprints[dst] for src, dst in edges)
    components = reference_components(fingerprints, edges)

    rows_by_id = index_by_id(find_near_duplicates(documents(spark, enumerate(texts))))
    assert {
        doc_id: (row.fingerprint, row.component_id, row.kept)
        for doc_id, row in rows_by_id.items()
    } == {
        doc_id: (
            f"{fingerprints[doc_id]:016x}",
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in fingerprints
    }


def test_bucketing_and_tiling_preserve_components_under_skew(spark):
    rng, fingerprints = random.Random(1), set()
    for cluster_size in (150, 40, 2, 2, 2, 2, *[1] * 100):
        center = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                center
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            )
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= 3
    ]
    signed_fingerprints = np.array(list(fingerprints), np.uint64).view(np.int64)

    fingerprints_df = write_snapshot(
        table(spark, signed_fingerprints[:, None], fingerprint=pa.int64())
    )
    edges = link_fingerprints(
        fingerprints_df, radius=3, shelf_size=16, tile_size=8
    ).collect()
    unsigned_edges = [(row.node % 2**64, row.other % 2**64) for row in edges]
    assert reference_components(fingerprints, unsigned_edges) == reference_components(
        fingerprints, expected_edges
    )


@pytest.mark.parametrize(
    ("shelf_count", "radius", "count"),
    [(1, 3, 1), (2**16, 3, 4), (2**22, 3, 10), (9, 0, 1)],
)
def test_fingerprints_within_hamming_radius_match_under_at_least_one_mask(
    shelf_count, radius, count
):
    masks = build_bucket_masks(shelf_count, radius)
    assert len(masks) == count
    for flipped_bits in combinations(range(64), radius):
        assert any(mask & sum(1 << bit for bit in flipped_bits) == 0 for mask in masks)


def test_keeps_one_row_per_component_with_duplicate_rows_and_null_ids(strained):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    docs_df = documents(
        strained,
        [
            (4, text_a),
            (4, text_a),
            (None, text_a),
            (4, text_b),
            (None, text_c),
            (None, text_c),
        ],
    )
    result_df = find_near_duplicates(docs_df)
    assert sorted(str(row.component_id) for row in result_df.collect()) == [
        "4",
        "4",
        "4",
        "4",
        "None",
        "None",
    ]
    deduplicated = [
        (row.doc_id, row.text)
        for row in filter_kept_documents(docs_df, result_df).collect()
    ]
    assert sorted(deduplicated, key=str) == sorted(
        [(4, text_a), (4, text_b), (None, text_c)], key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
