import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from boreline.llm import queries
from boreline.llm.components import label_components
from tests.llm.support import CLASHING_NAMES, documents, generate_text, table


def run_stages(spark, docs_df, output_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(output_dir)).write.parquet(str(output_dir / name))
        docs_df = results[name] = spark.read.parquet(str(output_dir / name))
    return results


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    long_text = generate_text(0, 5000)
    regular_rows = [
        (i, generate_text(i, 1000), "en", "web" if i % 5 else None)
        for i in range(10, 50)
    ]
    edge_case_rows = [
        (1, None),
        (2, "123"),
        (3, long_text),
        (4, long_text.upper()),
        (4, long_text.upper()),
        (5, f"{long_text} th"),
    ]
    edge_case_rows.append((None, generate_text(1, 50), None))
    docs_df = documents(spark, regular_rows + edge_case_rows).withColumns(
        {name: lit(name) for name in CLASHING_NAMES}
    )
    results = run_stages(spark, docs_df, tmp_path)
    ids = {
        name: sorted(row.doc_id or 0 for row in stage_df.select("doc_id").collect())
        for name, stage_df in results.items()
    }

    assert ids["language_id"] == [0, 3, 4, 4, 5, *range(10, 50)]
    assert ids["exact_dedup"] == [0, 4, 5, *range(10, 50)]
    assert ids["simhash_dedup"] == [0, 4, *range(10, 50)]
    assert (
        set(ids["source_mixture"]) < set(ids["simhash_dedup"])
        and ids["source_mixture"].count(10) == 2
    )
    assert ids["sentencepiece_tokens"] == ids["source_mixture"]
    for stage_df in list(results.values())[:-1]:
        assert (
            stage_df.dtypes == docs_df.dtypes and stage_df.subtract(docs_df).isEmpty()
        )


def test_pipeline_runs_end_to_end(spark, data_root):
    result = corpus_pipeline.run(spark, str(data_root / "sf0.001")).toPandas()
    assert len(result) > 100 and result.round_trip.all() and (result.n_tokens > 0).all()


@pytest.fixture(scope="module")
def empty_tables(spark, data_root, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "embeddings", "pages", "labels"):
        empty_df = queries.read_corpus(spark, data_root / "sf0.001", name).limit(0)
        empty_df.withColumns(
            {column: lit(0) for column in CLASHING_NAMES}
        ).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.exact_dedup,
        queries.language_id,
        queries.source_mixture,
        queries.substring_dedup,
        queries.sentencepiece_tokens,
        queries.embedding_dedup,
        queries.page_texts,
        queries.toxicity,
    ],
)
def test_empty_tables_with_column_name_collisions_return_no_rows(
    spark, empty_tables, query
):
    assert query(spark, empty_tables).collect() == []


def test_labels_connected_components_of_chain_and_star_graphs(spark):
    chain_edges = [(37 * i % 101, 37 * (i + 1) % 101) for i in range(100)]
    star_edges = [(250, leaf) for leaf in range(200, 250)]
    nodes_df = spark.range(300).selectExpr(
        "id AS node", "1000 - id AS label", "if(id = 299, 2, 1) AS copies"
    )
    result = label_components(
        nodes_df,
        table(spark, chain_edges + star_edges, node=pa.int64(), other=pa.int64()),
    ).collect()
    expected = (
        dict.fromkeys(range(101), 900)
        | dict.fromkeys(range(200, 251), 750)
        | {299: 701}
    )
    assert {row.node: row.label for row in result} == expected
