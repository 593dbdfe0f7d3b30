"""Unoptimized reference image processing, with Java ImageIO as an independent codec."""

import re
import struct
import zlib
from pathlib import Path

import numpy as np

MEANS = np.array([0.485, 0.456, 0.406])
DEVIATIONS = np.array([0.229, 0.224, 0.225])


def is_image(path: str) -> bool:
    return bool(re.fullmatch(r"images/[^/]+/[^/]*\.(?i:png|jpg|jpeg)", path))


def _png_filter_predictor(
    filter_type: int, left: int, above: int, upper_left: int
) -> int:
    paeth = min(
        (left, above, upper_left),
        key=lambda value: abs(left + above - upper_left - value),
    )
    return (0, left, above, (left + above) // 2, paeth)[filter_type]


def png(
    samples: np.ndarray, bit_depth: int = 8, palette: np.ndarray | None = None
) -> bytes:
    """Encode a (height, width, channels) array as PNG, cycling through all five scanline filters."""
    height, width, channels = samples.shape
    bits = (samples.reshape(height, -1, 1) >> np.arange(bit_depth - 1, -1, -1)) & 1
    scanlines = np.packbits(bits.reshape(height, -1).astype(np.uint8), axis=1)
    stride = max(1, channels * bit_depth // 8)
    padded = np.pad(scanlines, ((1, 0), (stride, 0))).tolist()
    data = bytearray()
    for row, (above, line) in enumerate(zip(padded, padded[1:])):
        data.append(row % 5)
        for i in range(stride, len(line)):
            predicted = _png_filter_predictor(
                row % 5, line[i - stride], above[i], above[i - stride]
            )
            data.append((line[i] - predicted) % 256)
    color_type = {1: 0, 2: 4, 3: 2, 4: 6}[channels] if palette is None else 3
    compressed = zlib.compress(data)
    chunks = [
        b"IHDR" + struct.pack(">IIBBBBB", width, height, bit_depth, color_type, 0, 0, 0)
    ]
    chunks += [] if palette is None else [b"PLTE" + palette.astype(np.uint8).tobytes()]
    chunks += [b"IDAT" + compressed[:5], b"IDAT" + compressed[5:], b"IEND"]
    framed = [(len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks]
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def transcode(spark, content: bytes, file_format: str) -> bytes:
    """Re-encode an image in the given file format."""
    java_io = spark._jvm.java.io
    image_io = spark._jvm.javax.imageio.ImageIO
    stream = java_io.ByteArrayOutputStream()
    assert image_io.write(
        image_io.read(java_io.ByteArrayInputStream(content)), file_format, stream
    )
    return bytes(stream.toByteArray())


def decode_all(
    spark, files: dict[str, bytes], tmp_dir: Path
) -> dict[str, np.ndarray | None]:
    """Map each image path to its RGB pixels, or to None if it is not a complete PNG or JPEG."""
    paths = list(filter(is_image, files))
    for index, path in enumerate(paths):
        if files[path].endswith((b"IEND\xaeB`\x82", b"\xff\xd9")):
            (tmp_dir / str(index)).write_bytes(files[path])
    decoded = dict.fromkeys(paths)
    for (image,) in spark.read.load(str(tmp_dir), "image", dropInvalid=True).collect():
        pixels = np.frombuffer(image.data, np.uint8).reshape(
            image.height, image.width, -1
        )
        rgb = np.repeat(pixels, 3, 2) if image.nChannels == 1 else pixels[..., 2::-1]
        decoded[paths[int(Path(image.origin).name)]] = rgb
    return decoded


def _interpolation_matrix(in_size: int, out_size: int) -> np.ndarray:
    centers = (np.arange(out_size) + 0.5) * in_size / out_size - 0.5
    return np.stack(
        [np.interp(centers, np.arange(in_size), basis) for basis in np.eye(in_size)], 1
    )


def stretch(pixels: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize a channels-last image using bilinear interpolation."""
    row_weights = _interpolation_matrix(pixels.shape[0], height)
    col_weights = _interpolation_matrix(pixels.shape[1], width)
    return np.stack(
        [row_weights @ pixels[..., channel] @ col_weights.T for channel in range(3)], 2
    )


def normalize(pixels: np.ndarray) -> np.ndarray:
    return (pixels / 255 - MEANS) / DEVIATIONS


def resized(pixels: np.ndarray | None, side: int = 224) -> np.ndarray:
    return (
        np.zeros((side, side, 3))
        if pixels is None
        else normalize(stretch(pixels, side, side))
    )


def center_cropped(pixels: np.ndarray | None) -> np.ndarray:
    if pixels is None:
        return resized(None)
    height, width = (
        int(256 * side / min(pixels.shape[:2])) for side in pixels.shape[:2]
    )
    top = round((height - 224) / 2)
    left = round((width - 224) / 2)
    return normalize(stretch(pixels, height, width)[top : top + 224, left : left + 224])
