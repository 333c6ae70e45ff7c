"""Vectors packed into blocks, and exact inner products of whole numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a block of rows that a task looks at together.
BLOCK_ROWS = 4096
#: Sums of products below this are exact as doubles.
EXACT = 2.0**53
SMALLEST, LARGEST = -(2**63), 2**63 - 1


def usable(df: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """Rows with an id and a vector without null or non-finite components, as ``id``, ``vector`` and ``others``."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), *others)


def width(rows: DataFrame) -> int:
    """The most components that a vector of ``rows`` has."""
    return rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]


def matrix(vectors: pd.Series, wide: int, scale: float) -> np.ndarray:
    """One row per vector, each component x as floor(scale * x); missing components are 0."""
    if any(len(v) != wide for v in vectors):
        vectors = [np.pad(v, (0, wide - len(v))) for v in vectors]
    return np.floor(np.concatenate([np.empty(0), *vectors]).reshape(-1, wide) * scale)


def packed(numbers: np.ndarray) -> tuple[str, bytes]:
    """Name of the smallest number type that holds ``numbers`` exactly, and their bytes in it."""
    for form in ("int8", "int16", "int32"):
        limits = np.iinfo(form)
        if not numbers.size or (numbers.min() >= limits.min and numbers.max() <= limits.max):
            return form, numbers.astype(form).tobytes()
    return "float64", numbers.tobytes()


def unpacked(form: str, data: bytes, wide: int) -> np.ndarray:
    return np.frombuffer(data, form).astype(float).reshape(-1, wide) if wide else np.zeros((0, 0))


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """float where all sums of products of ``a`` and ``b`` are exact as doubles, else object, which stands for Python's whole numbers."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[-1])
    return float if most < EXACT else object


def as_exact(numbers: np.ndarray, kind: type) -> np.ndarray:
    return numbers if kind is float else np.vectorize(int, otypes=[object])(numbers) if numbers.size else numbers.astype(object)


def as_long(score: float | int) -> int:
    """``score`` as a 64-bit whole number; what lies beyond becomes the nearest one."""
    return min(max(int(score), SMALLEST), LARGEST)
