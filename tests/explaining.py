"""Helpers for inspecting Spark physical plans."""

import re
from itertools import takewhile

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_operator_inputs(operator: str, df: DataFrame) -> str:
    """Return the plan lines of all descendants of every occurrence of an operator."""
    nodes = [
        (re.match(r"[ :+-]*", line).end(), line)
        for line in get_physical_plan(df).splitlines()
    ]
    return "\n".join(
        descendant_line
        for index, (depth, line) in enumerate(nodes)
        if operator in line
        for _, descendant_line in takewhile(
            lambda node: node[0] > depth, nodes[index + 1 :]
        )
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())
