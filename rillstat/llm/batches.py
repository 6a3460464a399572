"""Helpers for processing text in size-bounded Arrow batches, computing results once per distinct word."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A task's intermediate arrays take roughly 20 times the memory of the text batch it is processing.
BATCH_BYTES = 8 * 2**20
# Spark cannot track many more shuffle partitions. Above this limit, tasks process multiple groups sequentially.
MAX_TASKS = 2**17


@dataclass
class _PickleByValue:
    """Wrapper that unpickles as ``model``, even on workers that cannot import the model's class."""

    model: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def slice_by_bytes(values: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices that split an array into similarly sized chunks of at most ``max_bytes`` plus one value."""
    ends = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    if len(ends):
        target_offsets = np.linspace(0, ends[-1], -(-ends[-1] // max_bytes) + 1)
        boundaries = np.unique(np.searchsorted(ends, target_offsets, side="right"))
        yield from (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Mapping], result_schema: str
) -> DataFrame:
    """Apply ``func`` to batches of whole texts, returning ``doc_id`` and the columns in ``result_schema``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        **func(batch["text"][row_slice]),
                    }
                )

    texts = docs.select("doc_id", sanitized_text().alias("text"))
    return texts.mapInArrow(
        process_batches, f"doc_id {texts.dtypes[0][1]}, {result_schema}"
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


@dataclass(frozen=True)
class Parts:
    """Strings split into dictionary-encoded parts.

    String ``i`` consists of ``distinct[index[bounds[i]:bounds[i + 1]]]``. Most words in a batch
    are duplicates, so expensive functions run on ``distinct`` and the results are combined per string.
    """

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, parts: pa.Array, bounds: np.ndarray) -> "Parts":
        encoded = parts.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @classmethod
    def at_spaces(cls, texts: pa.Array) -> "Parts":
        """Split before spaces that follow a non-whitespace character. No word or token spans these boundaries."""
        data, offsets = get_bytes_and_offsets(texts)
        spaces = np.flatnonzero(data == ord(" "))
        prev1, prev2, prev3 = (
            data.take(spaces - lag, mode="clip") for lag in (1, 2, 3)
        )
        # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
        after_word = (
            (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[after_word]] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return cls.of(parts, np.searchsorted(boundaries, offsets))

    def strings(self) -> list[str]:
        """Return the distinct parts as Python strings."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def split(self, split_func: Callable[[str], list[str]]) -> "Parts":
        """Split each distinct part further using ``split_func``."""
        lists = pa.array(
            map(split_func, self.strings()),
            pa.list_(pa.large_string()),
            size=len(self.distinct),
        )
        return self.of(lists.values, lists.offsets.to_numpy())

    def total(self, values: np.ndarray) -> np.ndarray:
        """Given one value per distinct part, return the sum for each string."""
        totals = np.zeros(len(self.bounds) - 1, values.dtype)
        non_empty = np.flatnonzero(np.diff(self.bounds))
        totals[non_empty] = np.add.reduceat(
            values.take(self.index), self.bounds[non_empty]
        )
        return totals

    def concatenate(self, lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct part, return the concatenated list for each string."""
        part_lists = lists.take(self.index)
        return pa.ListArray.from_arrays(
            part_lists.offsets.take(self.bounds), part_lists.values
        )
