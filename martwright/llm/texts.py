"""Column expressions that apply a Python function to a text column using Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

TextFunction = Callable[[bytes], object]


def map_texts(func: TextFunction, return_type: str, text: str) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes, treating null as empty."""
    return map_texts_with(lambda: func, return_type, text)


def map_texts_with(
    func_factory: Callable[[], TextFunction], return_type: str, text: str
) -> Column:
    """Like :func:`map_texts`, but call ``func_factory`` once per task to create the function."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array([func(value.as_py() or b"") for value in batch], arrow_type)

    return map_batches(text_bytes(text))


def text_bytes(text: str) -> Column:
    """Cast a text column to binary for use as Python UDF input.

    Spark's default Arrow batch size suits short rows. With documents, the batches and their copies
    in the JVM and Python worker use hundreds of megabytes of off-heap memory per task, so this sets
    the session's batch size to ``BATCH_BYTES`` unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return col(text).cast("binary")


def decode(data: bytes) -> str:
    """Decode UTF-8 bytes, substituting the replacement character for invalid sequences."""
    return data.decode(errors="replace")


def word_count(text: str) -> Column:
    """Count the words in each text, splitting on ASCII whitespace."""
    return map_texts(lambda data: len(data.split()), "long", text)
