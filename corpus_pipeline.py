"""Pipeline that turns raw documents into a tokenised training mixture.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve their input columns,
regardless of column names, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from boreline.llm.exact_dedup import find_exact_duplicates
from boreline.llm.language_id import fit_language_filters, filter_by_language_score
from boreline.llm.mixing import mix_sources
from boreline.llm.queries import load_default_codec, read_corpus
from boreline.llm.selection import filter_kept_documents
from boreline.llm.simhash import find_near_duplicates
from boreline.sources.scratch import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from ``docs``.

    A document's ``lang`` may be null. If all are null, no languages are learned and the result is empty.
    """
    return filter_by_language_score(docs, fit_language_filters(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text counts as empty; null IDs sort lowest."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, keep="largest"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Texts without words form one cluster."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words=3, radius=3)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Null counts as a source; texts without words are dropped."""
    return mix_sources(docs).select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and flag whether it round-trips. Null text yields no tokens."""
    return load_default_codec().encode(docs, round_trip=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mixture", mix),
    ("sentencepiece_tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet in shared scratch space."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
