"""Image decoding for binary columns, run on the executors.

Spark's ``image`` source only reads files and cannot detect truncated JPEGs. ``ImageDecoder.java`` exposes the same
JVM decoder as a UDF. It is compiled on first use and distributed to the executors as a JAR in the shared directory,
so no build or install step is needed.
"""

from __future__ import annotations

import io
import zipfile
from functools import cache
from importlib import resources

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function, lit, startswith
from pyspark.sql.types import StructType

from panewright.functions.columns import ColumnOrName, first_match
from panewright.storage.scratch import create_scratch_dir

# Magic bytes for each image format.
SIGNATURES = {"jpeg": b"\xff\xd8\xff", "png": b"\x89PNG\r\n\x1a\n"}

_UDF_NAME = "panewright_decode_image"
_IMAGE_SCHEMA = "height int, width int, n_channels int, data binary"


def image_format(content: ColumnOrName) -> Column:
    """Detect ``jpeg`` or ``png`` from the magic bytes of ``content``; return null for anything else."""
    return first_match(
        **{
            name: startswith(content, lit(signature))
            for name, signature in SIGNATURES.items()
        }
    )


def decode_image(spark: SparkSession, content: ColumnOrName) -> Column:
    """Decode a JPEG or PNG into ``height``, ``width``, ``n_channels`` and pixel ``data``; null unless fully decoded.

    Pixels are in row-major order from the top left, one byte per channel: greyscale, BGR or BGRA. Stored values are
    not converted. Palettes are expanded, and alpha is preserved only for colour images with their own alpha channel.
    """
    if not spark.catalog.functionExists(_UDF_NAME):
        spark.sql(f'ADD JAR "{_decoder_jar(spark.sparkContext)}"')
        # Registering by class name requires generic signatures, which Janino does not emit.
        jvm_session = spark._jsparkSession
        decoder = (
            jvm_session.sharedState()
            .jarClassLoader()
            .loadClass("panewright.ImageDecoder")
            .newInstance()
        )
        jvm_session.udf().register(
            _UDF_NAME,
            decoder,
            jvm_session.parseDataType(StructType.fromDDL(_IMAGE_SCHEMA).json()),
        )
    return call_function(_UDF_NAME, content, image_format(content))


@cache
def _decoder_jar(context: SparkContext) -> str:
    compiler = getattr(context._jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.cook(
        resources.files(__package__).joinpath("ImageDecoder.java").read_text()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, bytecode in compiler.getBytecodes().items():
            archive.writestr(f"{name.replace('.', '/')}.class", bytecode)
    jar = (
        create_scratch_dir(SparkSession.active(), "decoder")
        / "panewright-image-decoder.jar"
    )
    jar.write_bytes(buffer.getvalue())
    return jar.uri
