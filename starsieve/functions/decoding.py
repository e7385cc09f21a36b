"""Decode JPEG and PNG images from a binary column.

Spark's image source decodes with Java's ImageIO, but it only reads standalone files and accepts
truncated JPEGs as valid. ``ImageDecoder.java`` exposes the same decoders as a SQL UDF, so images
are decoded in the scan stage, whether they are standalone files or stored in a table.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function

from starsieve.domain import PICTURE_SCHEMA
from starsieve.functions.java import create_java_instance
from starsieve.session import tune_session

UDF_NAME = "starsieve_decode_picture"


def decode_picture(spark: SparkSession, content: Column | str) -> Column:
    """Return a struct of height, width, channels and pixels, or null if not fully decodable.

    The format is detected from the content, not the file name. The alpha channel is dropped.
    """
    if not tune_session(spark).catalog.functionExists(UDF_NAME):
        jvm_session = spark._jsparkSession
        decoder = create_java_instance(spark, "ImageDecoder")
        jvm_session.udf().register(
            UDF_NAME, decoder, jvm_session.parseDataType(PICTURE_SCHEMA.json())
        )
    return call_function(UDF_NAME, content)
