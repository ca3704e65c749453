"""Helpers for running NumPy code on texts inside Spark tasks with bounded memory."""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 19
BROADCAST_LIMIT_BYTES = 256 << 20
# Per-row overhead added to each text's size, so that chunks of empty texts are bounded too.
_ROW_BYTES = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Pickle this subpackage by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def sanitize_text(column: Column | str) -> Column:
    """Prepare text for the operators: replace null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The JVM and the Python worker hold several copies of each batch, all off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most `chunk_bytes` plus its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    for start, end in zip(bounds, bounds[1:]):
        yield texts[start:end]


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF. It takes a chunk of texts and returns one value per text.

    Only the text column is sent to Python; the other columns stay in the JVM.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts, chunk_bytes):
                yield func(chunk)
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so that Spark does not re-evaluate it to filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(sanitize_text(text))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of `batches` aligned with the `chunks` of their `text` column."""
    for batch in batches:
        start = 0
        for chunk in chunks(batch["text"], chunk_bytes):
            yield batch.slice(start, len(chunk))
            start += len(chunk)
    pa.default_memory_pool().release_unused()


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model or index to the executors. Its size must be bounded by its parameters."""
    payload = cloudpickle.dumps(model)
    if len(payload) > BROADCAST_LIMIT_BYTES:
        raise ValueError(
            f"a {type(model).__name__} of {len(payload):,} bytes is too large to send"
        )
    return spark.sparkContext.broadcast(_Pickled(payload))


class _Pickled:
    """Wrapper that unpickles to the object serialized in `payload`.

    Without it, Spark would pickle the object's class by reference rather than by value.
    """

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.payload,)
