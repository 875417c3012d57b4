"""Test image decoding from a binary column against Spark's image data source and hand-built files."""

import struct
import zlib

import numpy as np
import pytest

from shelfmark.functions.pixels import to_rgb, to_tensor
from shelfmark.plans import images
from shelfmark.sources.pictures import read_images
from tests.support import plain
from tests.support.compare import index_by_key
from tests.support.files import encode
from tests.support.tables import load

SHAPES = [(1, 1), (8, 8), (17, 33), (50, 7)]


def make_photo(height, width, channels):
    """Generate a photo-like image with smooth colour gradients and per-pixel brightness noise."""
    rows, columns = np.mgrid[:height, :width]
    colours = np.dstack(
        [90 + rows, 120 - columns, 100 + (rows + columns) // 2, 200 - rows]
    )[..., :channels]
    return (
        colours + np.random.default_rng(height).integers(-50, 50, (height, width, 1))
    ).astype(np.uint8)


def decode_with_jvm(spark, image_dir, files):
    for name, content in files.items():
        (image_dir / name).write_bytes(content)
    rows = index_by_key(read_images(spark, str(image_dir)), "file_name")
    return {name: plain.decode_image(row, (1, 3, 4)) for name, row in rows.items()}


def build_png(width, height, bit_depth, colour_type, scanlines, **extra_chunks):
    header = struct.pack(">II5B", width, height, bit_depth, colour_type, 0, 0, 0)
    chunks = {
        "IHDR": header,
        **extra_chunks,
        "IDAT": zlib.compress(scanlines),
        "IEND": b"",
    }
    framed_chunks = (
        struct.pack(">I", len(body)) + chunk_type.encode() + body
        for chunk_type, body in chunks.items()
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        chunk + struct.pack(">I", zlib.crc32(chunk[4:])) for chunk in framed_chunks
    )


@pytest.fixture(scope="module")
def sample_files(spark):
    image = make_photo(9, 12, 3)
    return [
        encode(spark, image, fmt, progressive=progressive)
        for fmt in ("jpeg", "png")
        for progressive in (False, True)
    ]


def test_decode_uploads_matches_jvm_decoder(spark, input_dir, tmp_path):
    uploads = {
        str(row["request_id"]): row["upload"]
        for row in load(input_dir, "predict_requests")
        if row["upload"] is not None
    }
    jvm_images = decode_with_jvm(spark, tmp_path, uploads)
    decoded_rows = index_by_key(images.decode_uploads(spark, input_dir), "request_id")
    assert set(map(str, decoded_rows)) == uploads.keys()
    for request_id, row in decoded_rows.items():
        image = jvm_images.get(str(request_id))
        if image is None:
            assert list(row.values())[1:] == ["unreadable", None, None, None, None]
        else:
            fmt = "png" if b"PNG" in uploads[str(request_id)][:4] else "jpeg"
            assert list(row.values())[1:] == [
                fmt,
                *image.shape,
                pytest.approx(to_rgb(image).mean(), rel=0.005),
            ]
