"""Stream VByte integer compression (Lemire, Kurz and Rupp, 2018).

Each integer takes one to four data bytes. Lengths are stored separately in control bytes, each
holding four two-bit lengths, so a whole stream can be decoded at once with a lookup table.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# For each control byte, a mask of which of the 16 bytes of its four little-endian integers to store.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def control_size(n_values: int) -> int:
    """Return the number of control bytes needed for ``n_values`` integers."""
    return (n_values + 3) // 4


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control and data bytes, zero-padding to a multiple of four values."""
    padded = np.zeros(control_size(len(values)) * 4, "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 256**n_bytes).view(np.uint8) for n_bytes in (1, 2, 3))
    control = sum(length_codes[lane::4] << shift for lane, shift in enumerate(_SHIFTS))
    return control, padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )


def unpack(control: np.ndarray, data: np.ndarray, n_values: int) -> np.ndarray:
    """Decode ``n_values`` integers from the output of ``pack``."""
    byte_positions = np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
    if len(byte_positions) != len(data) or len(control) != control_size(n_values):
        raise ValueError("The control bytes do not match the data bytes")
    padded = np.zeros(len(control) * 16, np.uint8)
    padded[byte_positions] = data
    return padded.view("<u4")[:n_values]
