"""Arrow and numpy helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds about ``size`` bytes or list items of ``column``."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        parts = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size
        starts = np.flatnonzero(run_start_mask(parts))
        for start, count in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, count)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For items of these lengths laid end to end, the item that each position belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for each start."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each position differs from the one before it in any key."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The items of a column of numeric lists, and the lists' offsets into them."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits, with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def count_bits_by_group(
    masks: np.ndarray, owners: np.ndarray, owner_count: int
) -> np.ndarray:
    """For each owner and bit position, how many of its masks have that bit set.

    ``masks`` has a row of bytes per mask, lowest bits first. Byte values are counted rather than
    bits, which takes one pass for eight positions.
    """
    bits_of_byte = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    cells = owners * 256
    totals = np.zeros((owner_count, masks.shape[1], 8), np.int64)
    for lane in range(masks.shape[1]):
        byte_counts = np.bincount(cells + masks[:, lane], minlength=owner_count * 256)
        totals[:, lane] = byte_counts.reshape(-1, 256) @ bits_of_byte
    return totals.reshape(owner_count, 8 * masks.shape[1])


def to_code_points(texts: pa.Array, padding: str) -> tuple[np.ndarray, np.ndarray]:
    """The code points of the texts, each between two ``padding`` characters, and the text that each is in."""
    joined = "".join([f"{padding}{text}{padding}" for text in texts.to_pylist()])
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_parent_indices(
        pc.utf8_length(texts).to_numpy() + 2
    )
