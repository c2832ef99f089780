"""Run user-defined scalar Python functions as Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabwright.functions.columns import ColumnOrName, column


def apply_scalar_udf(
    value: ColumnOrName, func: Callable[[Any], Any], return_type: DataType | str
) -> Column:
    """Apply ``func`` to each value, including nulls (passed as ``None``).

    Values are serialised to Python in Arrow batches, which preserves 64-bit integers and distinguishes null
    from NaN. This is still much slower than a built-in expression, so use it only for logic that needs Python.
    """
    if isinstance(return_type, str):
        return_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(return_type)

    def apply_to_batch(batch: pa.Array) -> pa.Array:
        return pa.array([func(item) for item in batch.to_pylist()], type=arrow_type)

    return F.arrow_udf(apply_to_batch, return_type)(column(value))
