"""Ragged arrays: variable-length rows stored as flat values and offsets, used for texts, words and token ids."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def portions(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split rows into balanced [start, end) chunks, each exceeding ``size`` values by at most one row."""
    n_chunks = max(1, -(-int(offsets[-1]) // size))
    split_points = np.searchsorted(
        offsets, np.arange(n_chunks) * (offsets[-1] / n_chunks)
    )
    bounds = np.unique(np.append(split_points, len(offsets) - 1)).tolist()
    return zip(bounds, bounds[1:])


class Ragged:
    """Ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The rows cover all of ``values``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
    ) -> Ragged:
        """View an Arrow binary column as rows of ``dtype``. Nulls become empty rows."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.chunk(0) if array.num_chunks == 1 else array.combine_chunks()
        if not len(array):
            return cls(np.zeros(0, dtype), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_bytes(cls, rows: Sequence[bytes | str | None]) -> Ragged:
        return cls.from_binary(pa.array(rows, pa.large_binary()))

    @classmethod
    def stack(cls, arrays: Sequence[Ragged], dtype: type | str) -> Ragged:
        """Concatenate ragged arrays along the row axis."""
        return cls.from_binary(
            pa.chunked_array(
                [array.to_binary() for array in arrays], pa.large_binary()
            ),
            dtype,
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> list[str]:
        """Decode each row as UTF-8, replacing invalid sequences with U+FFFD."""
        try:
            return (
                self.to_binary()
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
        except pa.ArrowInvalid:
            return [row.tobytes().decode(errors="replace") for row in self]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.lengths)

    def portions(self, size: int) -> Iterator[Ragged]:
        """Yield chunks of consecutive rows with about ``size`` values per chunk."""
        for start, end in portions(self.offsets, size):
            offsets = self.offsets[start : end + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> Ragged:
        return Ragged.from_binary(self.to_binary().take(indices), self.values.dtype)

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Return one row for each (start, length) slice of the flat values."""
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def joined(self, group_offsets: np.ndarray) -> Ragged:
        """Concatenate each group of consecutive rows, delimited by ``group_offsets``, into a single row."""
        return Ragged(self.values, self.offsets[group_offsets])

    def distinct(self) -> tuple[Ragged, np.ndarray]:
        """Dictionary-encode the rows, returning the distinct rows in first-seen order and each row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            Ragged.from_binary(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )
