"""Vectorized user-defined functions that run on Arrow batches with a declared return type."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, pandas_udf


def register_pandas_udf(
    spark: SparkSession,
    name: str,
    func: Callable[..., pd.Series | pd.DataFrame],
    return_type: str,
) -> Callable[..., Column]:
    """Register ``func`` as a pandas UDF under ``name`` for formulas and SQL, and return the UDF.

    ``func`` takes pandas Series and must have type hints. NaN results become null. For a struct
    return type, it must return a pandas DataFrame.
    """
    return spark.udf.register(name, pandas_udf(func, return_type))


def register_arrow_udf(
    spark: SparkSession, name: str, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Register a UDF like ``register_pandas_udf``, but for a function on Arrow arrays.

    Prefer this for array arguments such as book sides: their elements are passed as flat arrays,
    whereas pandas would create a Python object for each one.
    """
    return spark.udf.register(name, arrow_udf(func, return_type))


def flat_map_rows(
    rows: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Map each row of a batch or streaming DataFrame to zero or more rows of ``schema``.

    ``func`` receives batches of arbitrary size and must process each row independently.
    """

    def map_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(func, batches)

    return rows.mapInPandas(map_batches, schema)
