"""Builders for small test images, and simple but slow reference decoders for validating the library's decoder."""

from __future__ import annotations

import re
import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_COLOUR_TYPES = {1: 0, 3: 2, 4: 6}


def generate_random_pixels(
    height: int, width: int, channels: int, seed: int = 0
) -> np.ndarray:
    """Generate random greyscale, RGB or RGBA pixels."""
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), dtype=np.uint8
    )


def to_bgr_bytes(pixels: np.ndarray) -> bytes:
    """Convert ``pixels`` to bytes in the BGR(A) channel order used by image rows."""
    channels = pixels.shape[2]
    return pixels[..., [0] if channels == 1 else [2, 1, 0, 3][:channels]].tobytes()


def encode_png(
    pixels: np.ndarray, *extra_chunks: bytes, colour_type: int | None = None
) -> bytes:
    """Encode an 8-bit PNG with ``extra_chunks``. It declares a gamma value, which decoders must not apply."""
    height, width, channels = pixels.shape
    chunks = [
        b"IHDR"
        + struct.pack(
            ">IIBBBBB",
            width,
            height,
            8,
            colour_type or _COLOUR_TYPES[channels],
            0,
            0,
            0,
        ),
        b"gAMA" + struct.pack(">I", 100_000),
        *extra_chunks,
        b"IDAT" + zlib.compress(b"".join(b"\0" + row.tobytes() for row in pixels)),
        b"IEND",
    ]
    encoded_chunks = [
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    ]
    return PNG_SIGNATURE + b"".join(encoded_chunks)


def make_grey_jpeg(
    height: int, width: int, channels: int = 3, comment: bytes = b""
) -> bytes:
    """Build a baseline JPEG in which every sample is 128.

    Each block is two 1-bit Huffman codes: a zero DC difference and end-of-block.
    """
    components = range(1, channels + 1)
    # Each Huffman table also has a longer code, so different bits decode to a different image, as in a real file.
    huffman_table = bytes([1, 1] + [0] * 14 + [0, 7])
    segments = [
        (0xFE, comment),
        (0xDB, bytes([0] + [1] * 64)),
        (
            0xC0,
            struct.pack(">BHHB", 8, height, width, channels)
            + b"".join(bytes([n, 0x11, 0]) for n in components),
        ),
        (0xC4, b"\x00" + huffman_table + b"\x10" + huffman_table),
        (
            0xDA,
            bytes([channels])
            + b"".join(bytes([n, 0]) for n in components)
            + b"\x00\x3f\x00",
        ),
    ]
    headers = b"".join(
        struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload
        for marker, payload in segments
    )
    num_blocks = -(-height // 8) * -(-width // 8) * channels
    return b"\xff\xd8" + headers + bytes(-(-num_blocks // 4)) + b"\xff\xd9"


def decode_png(content: bytes) -> np.ndarray | None:
    """Decode an 8-bit PNG to pixels. Return ``None`` if the content is not a PNG or is truncated."""
    if not content.startswith(PNG_SIGNATURE) or len(content) < 33:
        return None
    width, height, _, colour_type = struct.unpack(">IIBB", content[16:26])
    channels = {type_code: count for count, type_code in _COLOUR_TYPES.items()}.get(
        colour_type, 1
    )
    compressed, palette, offset = b"", b"", 8
    while offset + 8 <= len(content):
        length, chunk_type = struct.unpack(">I4s", content[offset : offset + 8])
        if chunk_type == b"IDAT":
            compressed += content[offset + 8 : offset + 8 + length]
        elif chunk_type == b"PLTE":
            palette = content[offset + 8 : offset + 8 + length]
        offset += length + 12
    filtered = zlib.decompressobj().decompress(compressed)
    stride = width * channels + 1
    if len(filtered) < stride * height:
        return None
    rows = [[0] * (stride - 1 + channels)]
    for start in range(0, stride * height, stride):
        prev_row, row = rows[-1], [0] * channels
        for i, byte in enumerate(filtered[start + 1 : start + stride]):
            left, up, upper_left = row[i], prev_row[i + channels], prev_row[i]
            paeth_predictor = min(
                (left, up, upper_left),
                key=lambda value: abs(left + up - upper_left - value),
            )
            row.append(
                (
                    byte
                    + (0, left, up, (left + up) // 2, paeth_predictor)[filtered[start]]
                )
                % 256
            )
        rows.append(row)
    pixels = np.array(rows, np.uint8)[1:, channels:].reshape(height, width, channels)
    return (
        np.frombuffer(palette, np.uint8).reshape(-1, 3)[pixels[..., 0]]
        if colour_type == 3
        else pixels
    )


def get_image_shape(content: bytes) -> tuple[int, int, int] | None:
    """Return ``(height, width, channels)`` for a complete PNG or baseline JPEG, otherwise ``None``."""
    if content.startswith(b"\xff\xd8"):
        try:
            return _parse_jpeg_shape(content)
        except (struct.error, LookupError, StopIteration):
            return None
    pixels = decode_png(content)
    return None if pixels is None else pixels.shape


def _parse_jpeg_shape(content: bytes) -> tuple[int, int, int] | None:
    """Return a baseline JPEG's shape after Huffman-decoding every block. The end-of-image marker is not required."""
    offset, marker, huffman_tables = 2, 0, {}
    while marker != 0xDA:
        _, marker, length = struct.unpack_from(">BBH", content, offset)
        payload, offset = content[offset + 4 : offset + 2 + length], offset + 2 + length
        if marker == 0xC2:
            return None
        if marker == 0xC0:
            height, width, channels = struct.unpack_from(">HHB", payload, 1)
            sampling_factors = [
                divmod(payload[7 + 3 * channel], 16) for channel in range(channels)
            ]
        while marker == 0xC4 and payload:
            symbols, code, table = (
                iter(payload[17:]),
                0,
                huffman_tables.setdefault(payload[0], {}),
            )
            for size, count in enumerate(payload[1:17], start=1):
                table.update(
                    {f"{code + i:0{size}b}": next(symbols) for i in range(count)}
                )
                code = 2 * (code + count)
            payload = bytes(symbols)
    scan = re.split(rb"\xff(?!\x00)", content[offset:])[0].replace(b"\xff\x00", b"\xff")
    bits, bit_pos = "".join(f"{byte:08b}" for byte in scan), 0

    def read_symbol(table: dict[str, int]) -> int:
        nonlocal bit_pos
        code = next(
            bits[bit_pos : bit_pos + size]
            for size in range(1, 17)
            if bits[bit_pos : bit_pos + size] in table
        )
        bit_pos += len(code) + table[code] % 16
        return table[code]

    mcu_width, mcu_height = (8 * max(factors) for factors in zip(*sampling_factors))
    for _ in range(-(-width // mcu_width) * -(-height // mcu_height)):
        for channel in (
            channel
            for channel, (h, v) in enumerate(sampling_factors)
            for _ in range(h * v)
        ):
            read_symbol(huffman_tables[payload[2 + 2 * channel] // 16])
            coeff_index = 1
            while coeff_index < 64 and (
                symbol := read_symbol(
                    huffman_tables[16 + payload[2 + 2 * channel] % 16]
                )
            ):
                coeff_index += symbol // 16 + 1
    return (height, width, channels) if bit_pos <= len(bits) else None
