"""A distributed Bloom filter over all keys in a corpus.

A key's high bits select its *region*, and all of its filter bits fall within a single 64-bit word.

The filter grows with the corpus, so it is never held in full on one machine. Tasks build it in slices, write them to a
scratch folder, and load only the regions they query.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from loanloom.llm.batches import Batches, lengths_to_offsets, find_runs, splitmix64
from loanloom.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    shuffle_packed_records,
    opened,
    pack_records,
)
from loanloom.sources.filesystem import Folder
from loanloom.workspace import create_scratch_folder

# A region with this many keys takes 128 MB. Exceeding it adds false positives but never causes false negatives.
FILTER_CAPACITY = 2**26
REGION_SHIFT = 55

_KEYS_PER_WORD = 4
_SLICE_WORDS = 2**16
_PATTERN_BITS = 12
_BIT_MASKS = np.bitwise_or.reduce(
    np.uint64(1)
    << (splitmix64(np.arange(4 << _PATTERN_BITS, dtype=np.uint64)) & 63).reshape(4, -1)
)


class KeyFilter:
    """Bloom filter of the uint64 keys that ``extract_keys`` yields for ``rows``, with about ``n_keys`` per region."""

    def __init__(
        self,
        rows: DataFrame,
        extract_keys: Callable[[Batches], Iterable[np.ndarray]],
        n_keys: np.ndarray,
    ):
        spark = rows.sparkSession
        self._uri = Folder(spark, create_scratch_folder(spark, "filter")).arrow_uri
        self._n_words = np.minimum(n_keys, FILTER_CAPACITY) // _KEYS_PER_WORD + 1
        self._first_slices = lengths_to_offsets(-(-self._n_words // _SLICE_WORDS))

        def bucket_by_slice(batches: Batches) -> Iterator[pa.RecordBatch]:
            for keys in extract_keys(batches):
                regions = (keys >> REGION_SHIFT).view(np.int64)
                word_indexes = _word_indexes(keys, self._n_words[regions])
                slice_indexes = word_indexes // _SLICE_WORDS
                word_indexes = word_indexes & _SLICE_WORDS - 1
                # A slice only needs each key's word index and bit mask index, which take half the bytes of the key.
                encoded_keys = (
                    word_indexes << _PATTERN_BITS
                    | keys.view(np.int64) & 2**_PATTERN_BITS - 1
                )
                yield pack_records(
                    self._first_slices[regions] + slice_indexes,
                    encoded_keys.astype(np.uint32),
                )

        shuffled = shuffle_packed_records(
            rows.mapInArrow(bucket_by_slice, PACKED_RECORDS_SCHEMA), int(n_keys.sum())
        )
        self._filled = {
            row.slice
            for row in shuffled.mapInArrow(self._fill, "slice bigint").collect()
        }

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a membership test that may give false positives but never false negatives.

        All keys passed in a single call must belong to the same region.
        """
        load_region = lru_cache(2)(self._read)

        def may_contain(keys: np.ndarray) -> np.ndarray:
            if not len(keys):
                return np.zeros(0, bool)
            words = load_region(int(keys[0] >> REGION_SHIFT))
            masks = _key_bit_masks(keys)
            return (
                words.take(_word_indexes(keys, len(words)), mode="wrap") & masks
                == masks
            )

        return may_contain

    def _fill(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(self._uri)
        for slice_id, encoded_keys in opened(batches, np.uint32):
            n_words = self._n_words[
                np.searchsorted(self._first_slices, slice_id, "right") - 1
            ]
            words = np.zeros(min(n_words, _SLICE_WORDS), np.uint64)
            encoded_keys = np.sort(encoded_keys).astype(np.int64)
            starts, _ = find_runs(encoded_keys >> _PATTERN_BITS)
            words[encoded_keys[starts] >> _PATTERN_BITS] = np.bitwise_or.reduceat(
                _key_bit_masks(encoded_keys), starts
            )
            # Write to a temporary file and rename it, so a task retry never exposes a partial slice to readers.
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as file:
                file.write(words.tobytes())
            fs.move(temp_path, f"{root}/{slice_id}")
            yield pa.record_batch([[slice_id]], ["slice"])

    def _read(self, region: int) -> np.ndarray:
        fs, root = FileSystem.from_uri(self._uri)
        words = np.zeros(self._n_words[region], np.uint64)
        for slice_id, start in enumerate(
            range(0, len(words), _SLICE_WORDS), self._first_slices[region]
        ):
            if slice_id in self._filled:
                slice_words = words[start : start + _SLICE_WORDS]
                with fs.open_input_stream(f"{root}/{slice_id}") as file:
                    slice_words[:] = np.frombuffer(
                        file.read(), np.uint64, len(slice_words)
                    )
        return words


def _word_indexes(keys: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
    indexes = keys.view(np.int64) >> REGION_SHIFT - 32
    indexes &= 2**32 - 1
    indexes *= n_words
    indexes >>= 32
    return indexes


def _key_bit_masks(keys: np.ndarray) -> np.ndarray:
    return _BIT_MASKS.take(keys.view(np.int64) & 2**_PATTERN_BITS - 1, mode="wrap")
