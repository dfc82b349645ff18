import numpy as np
import pytest
from pyspark.sql.functions import col

from boreline.llm.mixing import MixtureConfig, choose_exponent, mix_sources
from tests.llm.support import documents

SIZES = np.array([9000, 700, 50])
COUNTS = np.array([1, 2, 3])
SOURCES = ["hot"] * 14 + ["middle"] * 4 + ["small", None]
CORPUS = [(i, "w " * (5 + i * 7 % 30), "en", SOURCES[i % 20]) for i in range(2000)]


def compute_expected_weights(exponent):
    raw_weights = np.repeat(SIZES, COUNTS) ** exponent
    return raw_weights / raw_weights.sum()


def collect_mixture(docs_df, config):
    mixture_df = (
        mix_sources(docs_df, config)
        .select("document.doc_id", "document.source", "*")
        .drop("document")
    )
    return (
        mixture_df.fillna("none", ["source"])
        .toPandas()
        .sort_values(["doc_id", "epoch"], ignore_index=True)
    )


def test_exponent_meets_target_entropy():
    weights = compute_expected_weights(
        choose_exponent(
            SIZES, COUNTS, MixtureConfig(target_entropy=0.8, max_epochs=1000)
        )
    )
    assert -(weights @ np.log(weights)) / np.log(6) == pytest.approx(0.8)


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = compute_expected_weights(
        choose_exponent(
            SIZES, COUNTS, MixtureConfig(target_entropy=1, max_epochs=3, budget=1)
        )
    )
    assert weights[-1] * (SIZES @ COUNTS) / 50 == pytest.approx(3)


def test_sources_are_not_reweighted_when_target_entropy_is_already_met():
    assert choose_exponent(SIZES, COUNTS, MixtureConfig(target_entropy=0.1)) == 1
    assert choose_exponent(SIZES[:1], COUNTS[:1], MixtureConfig()) == 1


@pytest.mark.parametrize("block_tokens", [20, 1000])
def test_source_token_budgets_are_filled_with_full_epochs_then_blocks(
    spark, block_tokens
):
    config = MixtureConfig(
        target_entropy=0.95, max_epochs=4, budget=1, block_tokens=block_tokens
    )
    mixture = collect_mixture(documents(spark, CORPUS), config)
    total_tokens = sum(len(row[1]) // 2 for row in CORPUS)
    assert mixture.groupby("source").weight.first().sum() == pytest.approx(1)
    assert mixture.position.between(0, 1).all() and mixture.epoch.max() > 0
    for source, rows in mixture.groupby("source"):
        assert -1 <= rows.weight.iloc[0] * total_tokens - rows.n_tokens.sum() < 35
        source_doc_ids = [row[0] for row in CORPUS if (row[3] or "none") == source]
        *full_epochs, last_epoch = (epoch for _, epoch in rows.groupby("epoch"))
        assert (
            all(list(epoch.doc_id) == source_doc_ids for epoch in full_epochs)
            and last_epoch.doc_id.is_unique
        )
        if full_epochs:
            sampled_counts = last_epoch.groupby("block").size()
            assert (
                sampled_counts
                < full_epochs[0].groupby("block").size()[sampled_counts.index]
            ).sum() <= 1


def test_mixture_depends_on_seed_but_not_partitioning_or_row_order(spark, strained):
    config = MixtureConfig(block_tokens=200)
    baseline = collect_mixture(documents(spark, CORPUS), config)
    assert baseline.round(9).equals(
        collect_mixture(documents(strained, CORPUS[::-1], partitions=5), config).round(
            9
        )
    )
    assert list(baseline.doc_id) != list(
        collect_mixture(
            documents(spark, CORPUS), MixtureConfig(block_tokens=200, seed=1)
        ).doc_id
    )


def test_handles_edge_case_rows_with_custom_token_counts(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "c", None, None),
        (2, None),
        (3, "", "en", "blank"),
    ]
    result_df = mix_sources(
        documents(spark, rows),
        MixtureConfig(target_entropy=0, budget=2),
        tokens=col("n_chars"),
    )
    assert sorted(
        (row.document.text, row.epoch, row.n_tokens) for row in result_df.collect()
    ) == [
        *[("a b", 0, 3)] * 2,
        *[("a b", 1, 3)] * 2,
        ("c", 0, 1),
        ("c", 1, 1),
    ]


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        MixtureConfig(budget=3, max_epochs=2)
