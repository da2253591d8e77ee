"""Compress unsigned integers by bit plane or byte plane, grouping the same bit or byte position of every value."""

from collections.abc import Sequence

import numpy as np
import zstandard

BIT_PLANES, BYTE_PLANES = 1, 8


def pack_planes(
    values: np.ndarray, plane_bits: int = BYTE_PLANES, level: int = 3
) -> list[bytes]:
    """Compress 32-bit ``values`` to one zstd frame per plane, least significant first, omitting all-zero high planes."""
    compressor = zstandard.ZstdCompressor(level)
    frames = []
    for shift in range(0, int(values.max(initial=0)).bit_length(), plane_bits):
        plane = (values >> shift).astype(np.uint8)
        frames.append(
            compressor.compress(
                np.packbits(plane & 1) if plane_bits == BIT_PLANES else plane
            )
        )
    return frames


def unpack_planes(
    frames: Sequence[bytes], count: int, plane_bits: int = BYTE_PLANES
) -> np.ndarray:
    """Decompress frames produced by ``pack_planes`` into the original ``count`` values."""
    values = np.zeros(count, "<u4")
    for plane_index, frame in enumerate(frames):
        plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
        if plane_bits == BIT_PLANES:
            plane = np.unpackbits(plane, count=count)
        values |= plane.astype("<u4") << (plane_index * plane_bits)
    return values
