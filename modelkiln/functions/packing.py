"""Lossless compression of bytes, integers and image tensors, for use inside tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_SIZE_BYTES = 8


def compress(data: bytes, level: int = 1) -> bytes:
    """Compress ``data`` with Zstandard, prefixing its original size as a little-endian uint64."""
    frame = pa.Codec("zstd", level).compress(data, asbytes=True)
    return len(data).to_bytes(_SIZE_BYTES, "little") + frame


def decompress(packed: bytes) -> bytes:
    """Decompress the output of ``compress``."""
    size = int.from_bytes(packed[:_SIZE_BYTES], "little")
    return pa.decompress(packed[_SIZE_BYTES:], size, "zstd", asbytes=True)


def pack_integers(values: np.ndarray, dtype: str) -> bytes:
    """Byte-shuffle and compress integers; grouping by byte position compresses leading zeros."""
    byte_matrix = np.ascontiguousarray(values, dtype).reshape(-1, 1).view(np.uint8)
    return compress(np.ascontiguousarray(byte_matrix.T).tobytes())


def unpack_integers(packed: bytes, dtype: str) -> np.ndarray:
    """Decode the output of ``pack_integers`` into a flat array."""
    byte_matrix = np.frombuffer(decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_matrix.T.flatten().view(dtype)


def _extrapolate_bits(second_last: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return the bits of the linearly extrapolated value; 0 for NaN, whose bits vary by machine."""
    with np.errstate(over="ignore", invalid="ignore"):
        prediction = last + (last - second_last)
    prediction[np.isnan(prediction)] = 0
    return prediction.view(np.int32)


def pack_tensor(tensor: np.ndarray) -> bytes:
    """Losslessly compress a float32 image tensor of shape (channels, height, width).

    Each row is predicted from the two above it, and only the residuals are stored. If the residuals
    are smooth along a row, their second differences are stored instead, as flagged by a leading
    column. Zigzag encoding moves the sign to the lowest bit.
    """
    values = np.ascontiguousarray(tensor, np.float32)
    residuals = values.view(np.int32).copy()
    residuals[:, 2:] -= _extrapolate_bits(values[:, :-2], values[:, 1:-1])
    second_diffs = np.diff(
        residuals, 2, prepend=np.zeros((*residuals.shape[:2], 2), np.int32)
    )
    is_smooth = (abs(second_diffs) > 127).sum(2) < (abs(residuals) > 127).sum(2)
    residuals[is_smooth] = second_diffs[is_smooth]
    flagged_rows = np.concatenate([is_smooth[..., None], residuals], axis=2)
    return pack_integers((flagged_rows << 1) ^ (flagged_rows >> 31), "<i4")


def unpack_tensor(packed: bytes, shape: Sequence[int]) -> np.ndarray:
    """Decode the output of ``pack_tensor`` into a tensor of the given shape."""
    zigzag = unpack_integers(packed, "<u4").reshape(*shape[:2], shape[2] + 1)
    flagged_rows = ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int32)
    is_smooth = flagged_rows[..., 0] == 1
    bits = flagged_rows[..., 1:].copy()
    bits[is_smooth] = bits[is_smooth].cumsum(1, np.int32).cumsum(1, np.int32)
    values = bits.view(np.float32)
    for row in range(2, shape[1]):
        bits[:, row] += _extrapolate_bits(values[:, row - 2], values[:, row - 1])
    return values
