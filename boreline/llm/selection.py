"""Filter documents using deduplication results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, count_if, min_by, struct, to_json

from boreline.llm.columns import row_key
from boreline.operators.joins import lookup_join
from boreline.sources.scratch import write_snapshot


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the documents that ``decisions`` (``row_key``, ``kept``) marks as not kept, preserving all columns.

    Only the keys of dropped rows are joined, so texts are not shuffled as long as those keys can be broadcast.
    If several rows share an id and text and one is kept, the row whose JSON representation sorts first is chosen.
    """
    key_decisions = decisions.groupBy("row_key").agg(
        bool_and("kept").alias("all_stay"), bool_or("kept").alias("stays")
    )
    duplicate_keys = write_snapshot(
        key_decisions.where("NOT all_stay").drop("all_stay"), ties=count_if("stays")
    )
    keyed_df = documents.select(struct("*").alias("row"), row_key())
    deduped_df = lookup_join(
        keyed_df, duplicate_keys.select("row_key"), ["row_key"], "left_anti"
    ).select("row")
    if duplicate_keys.measures["ties"]:
        tied_df = lookup_join(
            keyed_df,
            duplicate_keys.where("stays").select("row_key"),
            ["row_key"],
            "left_semi",
        )
        deduped_df = deduped_df.union(
            tied_df.groupBy("row_key")
            .agg(min_by("row", to_json("row")).alias("row"))
            .select("row")
        )
    return deduped_df.select("row.*")
