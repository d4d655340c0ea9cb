"""Lossless compression for arrays of mostly small integers, used to reduce shuffle size."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CODEC = "zstd"


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast integers to the narrowest signed dtype that holds them."""
    lower_bound = min(int(values.min(initial=0)), -1 - int(values.max(initial=0)))
    return values.astype(np.min_scalar_type(lower_bound), copy=False)


class PackedArray(NamedTuple):
    """An integer array stored as separately compressed byte ``planes``, least significant first.

    Zigzag encoding moves the sign to the lowest bit, so the upper planes are nearly all zero.
    """

    shape: tuple[int, ...]
    planes: list[bytes]

    @classmethod
    def of(cls, values: np.ndarray) -> PackedArray:
        """Encode and compress an integer array."""
        signed = downcast_integers(values).ravel()
        zigzag = (signed + signed) ^ (signed >> 8 * signed.itemsize - 1)
        planes = (
            (zigzag >> 8 * byte_idx).astype(np.uint8)
            for byte_idx in range(signed.itemsize)
        )
        return cls(
            values.shape, [pa.compress(plane, CODEC, asbytes=True) for plane in planes]
        )

    def unpacked(self) -> np.ndarray:
        """Return the decoded values in the narrowest signed dtype that holds them."""
        zigzag = self.unsigned()
        return (
            ((zigzag >> 1) ^ -(zigzag & 1))
            .view(f"i{len(self.planes)}")
            .reshape(self.shape)
        )

    def unsigned(self) -> np.ndarray:
        """Decompress the values into a flat array, leaving them zigzag-encoded."""
        size = math.prod(self.shape)
        *low_planes, high_plane = (
            np.frombuffer(pa.decompress(plane, size, CODEC), np.uint8)
            for plane in self.planes
        )
        zigzag = high_plane.astype(f"u{len(self.planes)}")
        for plane in reversed(low_planes):
            zigzag <<= 8
            zigzag |= plane
        return zigzag
