"""Helpers for inspecting a DataFrame's physical plan."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the plan and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
