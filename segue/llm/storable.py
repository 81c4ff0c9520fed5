"""Persist small models as single-row Parquet tables so they can be fitted in one job and applied in later jobs."""

from dataclasses import asdict
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import SparkSession


class Storable:
    """Base class that adds Parquet persistence to dataclasses whose fields are numbers or tuples of numbers."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fields to ``path``, which must not exist yet."""
        spark.createDataFrame(pa.Table.from_pylist([asdict(self)])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            **{
                name: _lists_to_tuples(value)
                for name, value in spark.read.parquet(path).first().asDict().items()
            }
        )


def _lists_to_tuples(value: Any) -> Any:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
