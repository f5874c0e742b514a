"""Persist small fitted models as single-row Parquet tables, so that later jobs can reuse them without refitting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def write_model(spark: SparkSession, path: str, **params: float | np.ndarray) -> None:
    """Write scalars and 1-D arrays as the columns of a new table. Fails if the path already exists."""
    spark.createDataFrame(
        pa.table({name: [value] for name, value in params.items()})
    ).write.parquet(path)


def read_model(spark: SparkSession, path: str) -> dict[str, float | np.ndarray]:
    """Read the model parameters written by `write_model`."""
    table = spark.read.parquet(path).limit(2).toArrow()
    if len(table) != 1:
        raise ValueError(f"{path} does not hold a model")
    return {name: _decode_cell(table[name][0]) for name in table.column_names}


def _decode_cell(cell: pa.Scalar) -> float | np.ndarray:
    return (
        cell.values.to_numpy(zero_copy_only=False)
        if isinstance(cell, pa.ListScalar)
        else cell.as_py()
    )
