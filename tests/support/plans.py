"""Looking at query plans."""

import re
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def get_formatted_plan(rows: DataFrame) -> str:
    """The text that ``explain('formatted')`` prints."""
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(rows._jdf.queryExecution(), "formatted")


def find_plan_nodes(plan: str, kind: str, column: str) -> list[str]:
    """The steps of one kind in a :func:`plan_of` that take in the column."""
    return [
        node
        for node in plan.split("\n\n")
        if re.search(rf"\) {kind}\b.*\nInput .*\b{column}#", node)
    ]


def count_join_output_rows(rows: DataFrame) -> int:
    """Run a query and count the rows that all its joins produced."""
    rows.collect()
    total = 0
    nodes = [rows._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(at) for at in range(node.children().size())]
        if "Join" in kind:
            total += node.metrics().apply("numOutputRows").value()
    return total


@contextmanager
def capture_saved_plans():
    """Gather the plans of all results that are checkpointed or written as Parquet within the block."""
    plans = []
    checkpoint = ClassicDataFrame.checkpoint
    parquet = DataFrameWriter.parquet

    def checkpointing(rows, *arguments):
        plans.append(get_formatted_plan(rows))
        return checkpoint(rows, *arguments)

    def writing(writer, *arguments, **options):
        plans.append(get_formatted_plan(writer._df))
        return parquet(writer, *arguments, **options)

    with patch.object(ClassicDataFrame, "checkpoint", checkpointing), patch.object(
        DataFrameWriter, "parquet", writing
    ):
        yield plans
