"""Order-independent DataFrame assertions and helpers for inspecting physical plans."""

import math
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from floodrate.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query, registering the tables it references in ``data_dir`` as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        if name in sql:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection.sql(sql)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.columns
    assert_rows(actual, expected.fetchall())


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles are compared to nine digits."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra: {actual_rows[len(expected_rows) :][:3]}, absent: {expected_rows[len(actual_rows) :][:3]}"


def assert_near_rank(
    estimates: Sequence[float], quantiles: Sequence[float], values: Iterable[float]
) -> None:
    """Assert that the percentile estimates are sorted and each has a rank error of at most 1%."""
    ordered = sorted(values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        lower = math.floor((quantile - 0.01) * len(ordered)) - 1
        upper = math.ceil((quantile + 0.01) * len(ordered))
        assert (
            ordered[max(lower, 0)] <= estimate <= ordered[min(upper, len(ordered) - 1)]
        )


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def find_plan_nodes(plans: Iterable, prefix: str) -> list:
    """Return the nodes in the physical ``plans`` whose name starts with ``prefix``."""
    nodes = []
    for plan in plans:
        children = plan.children()
        nodes += [plan] if plan.nodeName().startswith(prefix) else []
        nodes += find_plan_nodes(map(children.apply, range(children.size())), prefix)
    return nodes


def find_shuffles(plans: Iterable, *columns: str) -> list:
    """Return the shuffle exchanges in the physical ``plans`` that output any of ``columns``."""
    column_pattern = re.compile(rf"\b({'|'.join(columns)})#")
    return [
        node
        for node in find_plan_nodes(plans, "Exchange")
        if column_pattern.search(node.output().toString())
    ]


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [round(value, 7) + 0.0 if isinstance(value, float) else 0 for value in row]
    )


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(value) and math.isnan(wanted)
        )
    return type(value) is type(wanted) and value == wanted
