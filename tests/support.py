"""Helpers for building inputs and comparing results."""

from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staysift.model import Analyzer, Model, Vocabulary
from staysift.sources import files

ARRIVALS_SCHEMA = (
    "submission_id int, post_id int, received_at timestamp_ntz, text string"
)
AUDITS_SCHEMA = "audit_id int, post_id int, actual string, decided_at timestamp_ntz"


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_write(table_name: str):
    """Simulate a job failure after the given table is written but before it is committed."""
    original_create = files.create

    def create_or_fail(spark, path, content=""):
        if f"/{table_name}/_commits/" in path:
            raise Stopped
        original_create(spark, path, content)

    with patch.object(files, "create", create_or_fail):
        yield


def get_reference_sql(query):
    """Return the SQL constant named after the query in its sibling `_sql` module, or None."""
    module_name = f"{query.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql).arrow())


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    table = _to_arrow_table(result)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that columns, types and rows match in any row order, with floats within tolerance."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=0, atol=tolerance, err_msg=field.name
            )
        else:
            mismatches = [
                (a, b) for a, b in zip(left.to_pylist(), right.to_pylist()) if a != b
            ]
            assert not mismatches[:3], field.name


def make_toy_model(
    name: str = "toy", classes=("0", "1"), sign: float = 1.0, **model_kwargs
) -> Model:
    """Build a fixed-weight model that scores "amazing" as deceptive and "room" as truthful."""
    coefs = {"amazing": 2.0, "amazing stay": 1.0, "room": -2.0, "stay": 0.0}
    vocabulary = Vocabulary(
        Analyzer(("the", "an")), pa.array(list(coefs)), np.ones(len(coefs))
    )
    weights = sign * np.array([[coef] for coef in coefs.values()])
    return Model(
        name, vocabulary, classes, sign * np.array([-0.25]), weights, **model_kwargs
    )


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result
