"""Pass texts to Python workers in slices of bounded size.

Texts are passed as UTF-8 bytes, with null treated as empty. If the session has no Arrow batch size
limit configured, it is set to a small multiple of the slice size.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from hearthline.llm import ragged

# Bytes of text processed at a time. Derived arrays are tens of times larger.
SLICE_BYTES = 2**20

_ROWS_PER_BATCH = 10_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Spark's default is much higher, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * SLICE_BYTES))


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8, mapping null to empty bytes."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def values_of(column: pa.Array) -> list:
    """Convert a numeric or binary array without nulls to a list, faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def _slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    return ragged.batch_slices(pc.binary_length(texts).to_numpy() + 1, SLICE_BYTES)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield size-limited batch slices, each paired with the values of its ``text`` column."""
    for batch in batches:
        for row_slice in _slice_by_bytes(batch["text"]):
            yield batch[row_slice], values_of(batch["text"][row_slice])


def apply_to_texts(
    func: Callable[[list[bytes]], Sequence], text: Column | str, result_type: str
) -> Column:
    """Apply ``func`` to slices of texts in an Arrow UDF. It must return one value per text."""
    _limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def apply(texts: pa.Array) -> pa.Array:
        results = (
            func(values_of(texts[row_slice])) for row_slice in _slice_by_bytes(texts)
        )
        return pa.concat_arrays(
            [pa.array(result, arrow_type) for result in ([], *results)]
        )

    return apply(encode_utf8(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns matching ``schema``."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Run :func:`map_batches` with a function that maps tuples without nulls to small tuples."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        input_rows = (
            row for batch in batches for row in zip(*map(values_of, batch.columns))
        )
        for output_rows in batched(func(input_rows), _ROWS_PER_BATCH):
            yield [list(column) for column in zip(*output_rows)]

    return map_batches(df, apply, schema)


class _PickledByValue:
    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, even to executors without this package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(value))
