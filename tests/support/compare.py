"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

import json

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(
                    actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                )
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, first {mismatches[:3]}"
            )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns cast to float32 so rounding errors do not affect the order."""
    columns = {}
    for name, column in zip(table.column_names, table.columns, strict=True):
        is_nested = pa.types.is_nested(column.type)
        columns[name] = (
            pa.array(map(json.dumps, column.to_pylist()), pa.string())
            if is_nested
            else column
        )
    exact_keys = {
        name: column
        for name, column in columns.items()
        if not pa.types.is_floating(column.type)
    }
    float_keys = {
        name: column.cast(pa.float32(), safe=False)
        for name, column in columns.items()
        if name not in exact_keys
    }
    sort_keys = pa.table(exact_keys | float_keys)
    return pa.table(columns).take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
