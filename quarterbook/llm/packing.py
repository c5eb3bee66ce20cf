"""Encode arrays of small integers as compact binary values for shuffles and stored indexes."""

import numpy as np
import pyarrow as pa
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, split into byte planes from least to most significant."""
    byte_width = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([byte_width]), *blocks, compressor.flush()])


def unpack(cell: pa.BinaryScalar, dtype: type = np.int64) -> np.ndarray:
    packed = cell.as_py()
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros(planes.shape[1], dtype)
    for byte_index, plane in enumerate(planes):
        values |= plane.astype(dtype) << 8 * byte_index
    return values


def to_single_row_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap all values in a list array with a single row."""
    return pa.ListArray.from_arrays([0, len(values)], values)
