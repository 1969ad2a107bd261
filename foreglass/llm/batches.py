"""Utilities for running vectorised Python over text columns, in slices that bound worker memory usage."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from foreglass.llm.columns import columns_except

# Takes one Arrow array per input column and returns one array or list per output column.
BatchFunction = Callable[..., Sequence]

_SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    batch_fn: BatchFunction,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to ``inputs``, replacing columns of the same name.

    The first input must be text, and its byte size determines the slice boundaries. Non-input columns stay in the JVM.
    """
    output_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for arrays in _iter_slices(batch.flatten(), slice_bytes):
                yield pa.record_batch(
                    list(batch_fn(*arrays)), schema=arrow_schema
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(df.sparkSession)
    results = F.arrow_udf(process_batches, output_type)(
        F.struct(*_alias_inputs(inputs))
    )
    # Wrapping the UDF in a generator stops Spark from inlining it into downstream filters and re-evaluating it.
    return df.select(*columns_except(df, output_type.names), F.inline(F.array(results)))


def map_slices(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    batch_fn: BatchFunction,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Map each slice of ``inputs`` to any number of rows matching ``schema``, such as partial counts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for arrays in _iter_slices(batch.columns, slice_bytes):
                yield pa.record_batch(list(batch_fn(*arrays)), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(df.sparkSession)
    return df.select(*_alias_inputs(inputs)).mapInArrow(process_batches, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, unless the caller has already configured it.

    Executors hold several copies of each batch in off-heap memory that Spark does not track.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _alias_inputs(inputs: Sequence[Column]) -> list[Column]:
    return [column.alias(f"input_{i}") for i, column in enumerate(inputs)]


def _iter_slices(
    columns: Sequence[pa.Array], max_bytes: int
) -> Iterator[list[pa.Array]]:
    """Yield row slices with at most ``max_bytes`` in the first column. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(columns[0]).to_numpy())
    start = 0
    while start < len(columns[0]):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield [column[start:end] for column in columns]
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def group_into_lists(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Collect ``values`` into one list per group, preserving input order within each group."""
    return to_list_array(
        values[np.argsort(group_ids, kind="stable")],
        np.bincount(group_ids, minlength=n_groups),
    )


def get_utf8_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the offsets that delimit each string."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Split on whitespace and return the word dictionary, plus each occurrence's dictionary index and row index."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    indices = words.indices.to_numpy()
    nonempty = (pc.binary_length(words.dictionary).to_numpy() > 0)[indices]
    return (
        words.dictionary,
        indices[nonempty],
        word_lists.value_parent_indices().to_numpy()[nonempty].astype(np.int64),
    )


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
