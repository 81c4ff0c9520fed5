"""Materialize intermediate results so they survive executor loss, and record their size.

All data is written under ``spark.checkpoint.dir``, which must be shared by all nodes in the cluster.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    NumericType,
    StringType,
    StructType,
)

from segue.sources import folders

_WORD_BYTES = 8


class Size(NamedTuple):
    rows: int
    bytes: int


_sizes: WeakKeyDictionary[DataFrame, Size] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder beneath ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave the setting out; it gets a temporary folder, which
    is removed when Python exits.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="segue-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a reliable checkpoint and record its size. A no-op if it is already materialized."""
    return frame if frame in _sizes else materialize_with_metrics(frame)[0]


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute the named aggregate ``metrics`` over all rows in the same pass."""
    get_shared_folder(frame.sparkSession)
    return _store_and_measure(
        frame, lambda observed_df: observed_df.checkpoint(), metrics
    )


def get_measured_size(frame: DataFrame) -> Size:
    """Return the recorded size of a DataFrame produced by :func:`materialize` or :class:`LoopState`."""
    return _sizes[frame]


def materialize_and_select(frame: DataFrame, *columns: str) -> DataFrame:
    """Materialize ``frame`` and select or alias (``"a AS b"``) columns. The result inherits the size of ``frame``."""
    frame = materialize(frame)
    projected_df = frame.selectExpr(*columns)
    _sizes[projected_df] = _sizes[frame]
    return projected_df


class LoopState:
    """A state table that is rewritten on each iteration of a loop with no fixed iteration count.

    Writing a table gives each iteration accurate statistics, whereas a checkpoint would propagate ever-growing
    size estimates. It also allows the previous iteration's data to be deleted immediately.
    """

    def __init__(self, label: str):
        self._label = label
        self._path: str | None = None

    def renew(
        self, frame: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write ``frame`` and return it with ``metrics``. The previously returned DataFrame becomes unreadable."""
        return _store_and_measure(frame, self._replace, metrics)

    def _replace(self, frame: DataFrame) -> DataFrame:
        spark = frame.sparkSession
        previous_path, self._path = self._path, new_scratch_path(spark, self._label)
        frame.write.parquet(self._path)
        if previous_path:
            folders.remove_scratch_folder(spark, previous_path)
        return spark.read.schema(frame.schema).parquet(self._path)


def _store_and_measure(
    frame: DataFrame,
    store: Callable[[DataFrame], DataFrame],
    metrics: dict[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    row_bytes = " + ".join(
        _size_estimate_sql(f"`{column.name}`", column.dataType)
        for column in frame.schema
    )
    observation = Observation()
    size_metrics = [
        F.expr("count(*) AS _rows"),
        F.expr(f"coalesce(sum({row_bytes}), 0) AS _bytes"),
    ]
    stored_df = store(
        frame.observe(
            observation, *size_metrics, *(c.alias(name) for name, c in metrics.items())
        )
    )
    metric_values = observation.get
    _sizes[stored_df] = Size(metric_values.pop("_rows"), metric_values.pop("_bytes"))
    return stored_df, metric_values


def _size_estimate_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of ``expr`` in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{_WORD_BYTES}L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_estimate_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"{_WORD_BYTES}L * (2 + coalesce(array_size({expr}), 0))"
    if isinstance(data_type, ArrayType):
        element_bytes = _size_estimate_sql("element", data_type.elementType)
        return f"coalesce(aggregate({expr}, {2 * _WORD_BYTES}L, (total, element) -> total + {element_bytes}), 0)"
    return f"{3 * _WORD_BYTES if isinstance(data_type, DecimalType) else _WORD_BYTES}L"
