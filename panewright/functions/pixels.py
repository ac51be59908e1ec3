"""Arrow UDFs for image processing that requires Python.

The module is pickled by value, so executors do not need the library installed.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REGIONS = ("whole", "centre")
COLOUR_MEASURES = ("red", "green", "blue", "red_green", "green_blue", "blue_red")
COLOUR_FEATURES = tuple(
    f"{region}_{measure}" for region in REGIONS for measure in COLOUR_MEASURES
)


@arrow_udf(ArrayType(LongType()))
def colour_sums(data: pa.Array, width: pa.Array, channels: pa.Array) -> pa.Array:
    """Sum each RGB channel over all pixels of an image."""
    sums = [
        _to_rgb(*image).sum(axis=(0, 1), dtype=np.int64)
        for image in zip(data, width, channels)
    ]
    return pa.array(sums, pa.list_(pa.int64()))


@arrow_udf(ArrayType(DoubleType()))
def colour_features(data: pa.Array, width: pa.Array, channels: pa.Array) -> pa.Array:
    """Compute ``COLOUR_FEATURES``: channel means and brightness-invariant contrasts between channels."""
    features = []
    for image in zip(data, width, channels):
        pixels = _to_rgb(*image)
        top = pixels.shape[0] // 4
        left = pixels.shape[1] // 4
        centre = pixels[top : pixels.shape[0] - top, left : pixels.shape[1] - left]
        features.append(
            np.concatenate([_colour_measures(pixels), _colour_measures(centre)])
        )
    return pa.array(features, pa.list_(pa.float64()))


@arrow_udf(ArrayType(IntegerType()))
def shrunk(
    data: pa.Array,
    width: pa.Array,
    channels: pa.Array,
    new_height: pa.Array,
    new_width: pa.Array,
) -> pa.Array:
    """Downsample each image by block averaging and return its BGR values in row-major order."""
    images = (_to_rgb(*image)[..., ::-1] for image in zip(data, width, channels))
    means = map(_block_means, images, new_height.to_pylist(), new_width.to_pylist())
    return pa.array(
        [np.rint(image).astype(np.int32).ravel() for image in means],
        pa.list_(pa.int32()),
    )


def _block_means(pixels: np.ndarray, *sides: int) -> np.ndarray:
    for axis, size in enumerate(sides):
        split_indices = -(-np.arange(1, size) * pixels.shape[axis] // size)
        pixels = np.stack(
            [block.mean(axis) for block in np.split(pixels, split_indices, axis)], axis
        )
    return pixels


def _to_rgb(
    data: pa.BinaryScalar, width: pa.Int32Scalar, channels: pa.Int32Scalar
) -> np.ndarray:
    """Convert greyscale, BGR or BGRA bytes to an RGB array of shape ``(height, width, 3)``."""
    pixels = np.frombuffer(data.as_buffer(), np.uint8).reshape(
        -1, width.as_py(), channels.as_py()
    )
    return np.broadcast_to(pixels[..., 2::-1], (*pixels.shape[:2], 3))


def _colour_measures(pixels: np.ndarray) -> np.ndarray:
    means = pixels.mean(axis=(0, 1))
    return np.concatenate([means, (means - np.roll(means, -1)) / max(means.sum(), 1.0)])
