"""Queries that run the corpus operators with production settings on the tables in a directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2

from boreline.llm.columns import in_fold, sanitize_text, split_words
from boreline.llm.embedding_dedup import find_similar_embeddings
from boreline.llm.exact_dedup import find_exact_duplicates
from boreline.llm.html_extraction import extract_main_text
from boreline.llm.language_id import fit_language_filters
from boreline.llm.mixing import mix_sources
from boreline.llm.piece_coding import PieceCodec
from boreline.llm.simhash import find_near_duplicates
from boreline.llm.substring_dedup import remove_duplicate_spans
from boreline.llm.toxicity import fit_toxicity

PIECE_MODEL = "piece_bpe_32k.model"

# DuckDB SQL equivalent of exact_dedup.
EXACT_DEDUP_SQL = """
WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def read_corpus(
    spark: SparkSession, data_dir: str | os.PathLike, table: str = "documents"
) -> DataFrame:
    """Read ``<table>.parquet`` from a directory on any file system that Spark can access."""
    return spark.read.parquet(f"{os.fspath(data_dir).rstrip('/')}/{table}.parquet")


def load_default_codec(model_path: str | os.PathLike | None = None) -> PieceCodec:
    """Load a codec from ``model_path``, defaulting to :data:`PIECE_MODEL` in ``$TOKENIZER_DIR``."""
    return PieceCodec.from_file(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    return find_exact_duplicates(read_corpus(spark, sf_dir), keep="largest").drop(
        "row_key"
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_corpus(spark, sf_dir)
    held_out = in_fold(3, 1)
    prediction = fit_language_filters(documents.where(~held_out)).identify(
        sanitize_text()
    )
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return scored_df.select("doc_id", "held_out", "found.lang_pred", "found.score")


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(read_corpus(spark, sf_dir)).drop("row_key")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the manifest of a mixture with rebalanced sources, with one row per document occurrence."""
    mixture = mix_sources(read_corpus(spark, sf_dir).select("doc_id", "text", "source"))
    return mixture.select(
        "document.doc_id",
        "document.source",
        "n_tokens",
        "weight",
        "epoch",
        "block",
        "position",
    )


def sentencepiece_tokens(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, with a round-trip check and a parity check against SentencePiece."""
    return load_default_codec(model_path).encode(
        read_corpus(spark, sf_dir), round_trip=True, parity=True
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 20-word spans and return each document's word counts and a hash of its remaining text."""
    kept_text_hash = sha2(array_join(split_words(col("text")), " "), 256).alias(
        "kept_sha256"
    )
    return remove_duplicate_spans(read_corpus(spark, sf_dir), window=20).select(
        "doc_id", "n_words", "n_removed", kept_text_hash
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's matches with a cosine similarity of at least 0.9, and its duplicate group."""
    return find_similar_embeddings(
        read_corpus(spark, sf_dir, "embeddings"), threshold=0.9
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, sf_dir, "pages"))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of the documents from training."""
    documents = read_corpus(spark, sf_dir).select(
        "doc_id", "text", in_fold(5, 0).alias("held_out")
    )
    model = fit_toxicity(
        documents, read_corpus(spark, sf_dir, "labels").where(~in_fold(5, 0))
    )
    return model.score(documents, keep=("doc_id", "held_out"))
