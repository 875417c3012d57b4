"""Helpers for encoding image files with Java ImageIO and inspecting their headers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shelfmark.functions.pixels import resize_upload

# Java BufferedImage type constants, keyed by channel count.
_IMAGE_TYPES = {1: 10, 3: 5, 4: 6}
_MODE_DEFAULT = 1
_JPEG_METADATA = "javax_imageio_jpeg_image_1.0"


def encode(
    spark: SparkSession,
    pixels: np.ndarray,
    image_format: str,
    *,
    progressive: bool = False,
    restart: int = 0,
) -> bytes:
    """Encode an image as 'jpeg' or 'png'; a nonzero ``restart`` sets the JPEG restart interval in MCUs."""
    jvm = spark._jvm
    height, width, channels = pixels.shape
    image = jvm.java.awt.image.BufferedImage(width, height, _IMAGE_TYPES[channels])
    image.getRaster().setDataElements(0, 0, width, height, pixels.tobytes())
    writer = jvm.javax.imageio.ImageIO.getImageWritersByFormatName(image_format).next()
    options = writer.getDefaultWriteParam()
    if progressive:
        options.setProgressiveMode(_MODE_DEFAULT)
    metadata = writer.getDefaultImageMetadata(
        jvm.javax.imageio.ImageTypeSpecifier(image), options
    )
    if restart:
        tree = metadata.getAsTree(_JPEG_METADATA)
        marker = jvm.javax.imageio.metadata.IIOMetadataNode("dri")
        marker.setAttribute("interval", str(restart))
        tree.getLastChild().insertBefore(marker, tree.getLastChild().getFirstChild())
        metadata.setFromTree(_JPEG_METADATA, tree)
    buffer = jvm.java.io.ByteArrayOutputStream()
    stream = jvm.javax.imageio.stream.MemoryCacheImageOutputStream(buffer)
    writer.setOutput(stream)
    writer.write(
        None,
        jvm.javax.imageio.IIOImage(image, None, metadata if restart else None),
        options,
    )
    stream.close()
    return bytes(buffer.toByteArray())


def read_channel_count(content: bytes) -> int | None:
    """Return the channel count from the image header, or None if the content is not a complete JPEG or PNG."""
    if content.startswith(b"\x89PNG") and content[-8:-4] == b"IEND":
        return {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[content[25]]
    if content.startswith(b"\xff\xd8") and content.endswith(b"\xff\xd9"):
        offset = 2
        while content[offset + 1] not in (0xC0, 0xC2):
            offset += 2 + int.from_bytes(content[offset + 2 : offset + 4])
        return content[offset + 9]
    return None
