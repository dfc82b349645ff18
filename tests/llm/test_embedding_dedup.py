import numpy as np
import pyarrow as pa
import pytest

from boreline.llm.embedding_dedup import PivotIndex, find_similar_embeddings
from tests.llm.support import index_by_id, reference_components, table


def make_embeddings_df(spark, rows):
    return table(spark, list(rows), vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    bases = normalise(rng.normal(size=(300, 64)))
    vectors = np.vstack(
        [
            bases,
            make_vectors_at_cosine(rng, bases[:200], 0.9001),
            make_vectors_at_cosine(rng, bases[200:], 0.8999),
        ]
    )
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    actual = (
        find_similar_embeddings(make_embeddings_df(spark, enumerate(vectors)))
        .toPandas()
        .sort_values("vec_id")
        .n_links.to_numpy()
    )
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.98


@pytest.mark.parametrize("vector_count", [10**3, 10**9, 10**11])
def test_index_of_any_size_retrieves_pairs_at_threshold(vector_count):
    rng = np.random.default_rng(2)
    index = PivotIndex.sized_for(vector_count)
    bases = normalise(rng.normal(size=(1000, 64)))
    left_pivots = index.permutations(bases)
    right_pivots = index.permutations(make_vectors_at_cosine(rng, bases, 0.9))
    shared_counts = (left_pivots[:, :, None] == right_pivots[:, None, :]).sum(
        axis=(1, 2)
    )
    assert (shared_counts >= index.min_shared).mean() > 0.97


@pytest.mark.parametrize(
    "spread",
    [{"tile_size": 16}, {"tile_size": 40, "max_list": 0}],
    ids=["tiles", "pivot pairs"],
)
def test_dense_clusters_and_chains_match_brute_force(spark, spread):
    rng = np.random.default_rng(1)
    chain = [normalise(rng.normal(size=(1, 32)))]
    for _ in range(25):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.97))
    cluster = make_vectors_at_cosine(
        rng, np.repeat(normalise(rng.normal(size=(1, 32))), 60, axis=0), 0.99
    )
    vectors = rng.permutation(
        np.vstack(
            [
                *chain,
                cluster,
                cluster[:5],
                cluster[:1],
                normalise(rng.normal(size=(20, 32))),
            ]
        )
    )
    adjacency = vectors @ vectors.T >= 0.96
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    index = PivotIndex(pivots=256, nearest=8, **spread)
    actual = index_by_id(
        find_similar_embeddings(
            make_embeddings_df(spark, enumerate(vectors)), 0.96, index
        ),
        "vec_id",
    )
    assert {vec_id: row[1:] for vec_id, row in actual.items()} == {
        vec_id: (adjacency[vec_id].sum() - 1, component, vec_id == component)
        for vec_id, component in components.items()
    }


def test_handles_edge_case_vectors_and_duplicate_rows(strained):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    similar = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
        (None, [2.0, 2.1]),
    ]
    rows = [
        *enumerate(invalid * 2),
        *similar,
        (30, [1.0, 1.0, 0.0]),
        (31, [-1.0, -1.0]),
    ]
    actual = find_similar_embeddings(make_embeddings_df(strained, rows)).collect()
    expected = [(key, 0, key, True) for key in (*range(12), 30, 31)] + [
        (key, 4, 20, key == 20) for key, _ in similar
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
