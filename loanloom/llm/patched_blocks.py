"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers in blocks of 128.

A block stores its values as offsets from their minimum. Offsets are bit-packed at the width needed for a chosen
percentile, and the high bits of outliers are stored in an exception list::

    minimum (4 bytes)   width (1)   exceptions (1)   patch bytes (1)
    ``width`` bit planes of 16 bytes, lowest bit first
    per exception: its position (1), and its bits above ``width`` (``patch bytes``)

Numbers are little-endian. Encoding is vectorised: each block is a row of a padded byte matrix, and a mask selects the
bytes in use.
"""

from __future__ import annotations

import math

import numpy as np

BLOCK_VALUES = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)
_EXCEPTION_DTYPE = np.dtype([("position", "u1"), ("patch", "<u4")])
_PLANE_BYTES = BLOCK_VALUES // 8


def pack(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's size. A partial last block is padded with its own minimum."""
    if n_padding := -len(values) % BLOCK_VALUES:
        values = np.append(
            values, np.full(n_padding, values[n_padding - BLOCK_VALUES :].min())
        )
    blocks = values.astype(np.uint32, copy=False).reshape(-1, BLOCK_VALUES)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    offsets = blocks - headers["minimum"][:, None]

    rank = max(math.ceil(BLOCK_VALUES * percentile / 100), 1) - 1
    headers["width"] = _bit_length(np.partition(offsets, rank, axis=1)[:, rank])
    patches = offsets >> headers["width"][:, None]
    block_indices, positions = np.divmod(np.flatnonzero(patches != 0), BLOCK_VALUES)
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["patch_bytes"] = (_bit_length(patches.max(axis=1)) + 7) // 8

    layout = _BlockLayout(headers)
    layout.headers[:] = headers
    for bit in range(layout.planes.shape[1]):
        if bit % 8 == 0:
            octets = (offsets >> bit).astype(np.uint8)
        layout.planes[:, bit] = np.packbits(octets & 1 << bit % 8).reshape(
            -1, _PLANE_BYTES
        )
    layout.exceptions["position"][layout.is_exception] = positions
    layout.exceptions["patch"][layout.is_exception] = patches[block_indices, positions]
    return layout.cells[layout.is_used], np.count_nonzero(layout.is_used, axis=1)


def unpack(data: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks at the byte offsets ``block_starts``. They must span all of ``data``."""
    headers = data[block_starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )[:, 0]
    layout = _BlockLayout(headers)
    layout.cells[layout.is_used] = data

    values = np.zeros((len(headers), BLOCK_VALUES), np.uint32)
    for low_bit in range(0, layout.planes.shape[1], 8):
        octets = np.zeros(values.size, np.uint8)
        for plane in reversed(layout.planes[:, low_bit : low_bit + 8].swapaxes(0, 1)):
            octets += octets + np.unpackbits(plane)
        values |= octets.reshape(values.shape).astype(np.uint32) << low_bit
    block_indices = np.repeat(np.arange(len(headers)), headers["exceptions"])
    exceptions = layout.exceptions[layout.is_exception]
    values[block_indices, exceptions["position"]] |= (
        exceptions["patch"] << headers["width"][block_indices]
    )
    return (values + headers["minimum"][:, None]).ravel()


class _BlockLayout:
    """A padded byte matrix, ``cells``, with one row per block and views of the headers, bit planes and exceptions."""

    def __init__(self, headers: np.ndarray):
        n_blocks = len(headers)
        is_plane, self.is_exception = (
            np.arange(headers[field].max()) < headers[field][:, None]
            for field in ("width", "exceptions")
        )
        is_exception_byte = (
            np.arange(_EXCEPTION_DTYPE.itemsize)
            <= headers["patch_bytes"][:, None, None]
        )
        section_masks = [
            np.ones((n_blocks, _HEADER_DTYPE.itemsize), bool),
            np.repeat(is_plane, _PLANE_BYTES, axis=1),
            (self.is_exception[:, :, None] & is_exception_byte).reshape(n_blocks, -1),
        ]
        self.is_used = np.hstack(section_masks)
        planes_shape = (is_plane.shape[1], _PLANE_BYTES)
        exceptions_shape = (self.is_exception.shape[1],)
        rows = np.zeros(
            n_blocks,
            [
                ("header", _HEADER_DTYPE),
                ("planes", "u1", planes_shape),
                ("exceptions", _EXCEPTION_DTYPE, exceptions_shape),
            ],
        )
        self.cells = rows.view(np.uint8).reshape(n_blocks, -1)
        self.headers = rows["header"]
        self.planes = rows["planes"]
        self.exceptions = rows["exceptions"]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
