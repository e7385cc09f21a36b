"""Minimal PNG encoder for test images with known pixel values."""

import struct
import zlib

import numpy as np

COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}
PALETTE_TYPE = 3


def _encode_chunk(tag: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + tag
        + data
        + struct.pack(">I", zlib.crc32(tag + data))
    )


def png_from_rows(
    rows: list[bytes],
    width: int,
    bit_depth: int,
    colour_type: int,
    palette: bytes = b"",
) -> bytes:
    header = struct.pack(">IIBBBBB", width, len(rows), bit_depth, colour_type, 0, 0, 0)
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            _encode_chunk(b"IHDR", header),
            _encode_chunk(b"PLTE", palette) if palette else b"",
            _encode_chunk(
                b"IDAT", zlib.compress(b"".join(b"\0" + row for row in rows))
            ),
            _encode_chunk(b"IEND", b""),
        ]
    )


def encode_png(image: np.ndarray) -> bytes:
    """Encode a (height, width, channels) array with one to four channels as a PNG."""
    _, width, channels = image.shape
    rows = [row.tobytes() for row in image]
    return png_from_rows(rows, width, 8 * image.itemsize, COLOUR_TYPES[channels])
