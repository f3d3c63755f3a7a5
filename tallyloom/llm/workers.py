"""Helpers for running this package's Python code on executors, over Arrow slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyloom.session import new_scratch_path
from tallyloom.sources.files import write_bytes

# Intermediate arrays take tens of bytes per input byte or element, so this bounds a worker's memory usage.
SLICE_SIZE = 1 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors.

    Does nothing if the package was loaded from an archive, since it was then already submitted with the job.
    """
    context = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if context in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = f"{new_scratch_path(spark)}.zip"
    write_bytes(spark, zip_path, buffer.getvalue())
    context.addPyFile(zip_path)
    _shipped_contexts.add(context)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of whole texts or lists, each with at most ``size`` bytes or elements excluding its first value."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values.slice(start, end - start)


def map_slices(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply ``func`` to slices of a text or array column. It must return one ``return_type`` value per row."""
    ship_package(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, size))

    # Mark the UDF nondeterministic, or Spark duplicates the call in every filter and field that reads its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(column)


def map_texts(
    spark: SparkSession,
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply :func:`map_slices` to a text column, converting invalid UTF-8 bytes to replacement characters."""
    return map_slices(spark, F.make_valid_utf8(text), func, return_type, size)


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning the words and the index of the text each came from."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word).dictionary_encode(),
        word_lists.value_parent_indices().filter(is_word).to_numpy(),
    )
