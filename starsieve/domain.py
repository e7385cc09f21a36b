"""Column names, codes and schemas for the sky catalogue and the image archive.

Operators use these as defaults; all of them can be overridden per call.
"""

from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ROW_ID = "row_id"
TARGET = "redshift"

# Photometric bands from ultraviolet to infrared, and the subset validated during cleaning.
BANDS = ("u", "g", "r", "i", "z")
CHECKED_BANDS = ("u", "g", "z")

# Sentinel value for a failed measurement, and the lower bound for a valid magnitude.
SENTINEL = -9999.0
MIN_VALID_MAGNITUDE = -100.0

COORDINATES = ("alpha", "delta")
MEASUREMENTS = (*COORDINATES, *BANDS, TARGET)
FEATURES = (*COORDINATES, *BANDS, "class_code")

# Identifier and instrument columns, in catalogue order. They are not predictive of redshift.
IDENTIFIERS = (
    "obj_id",
    "run_id",
    "rerun_id",
    "cam_col",
    "field_id",
    "spec_obj_id",
    "plate",
    "mjd",
    "fiber_id",
)

# Numeric code of each object class.
CLASS_CODES = {"GALAXY": 0, "STAR": 1, "QSO": 2}

# Coarse class, keyed by the first character of a morphology label.
COARSE_CLASSES = {"E": "smooth", "S": "features_or_disk", "A": "star_or_artifact"}

# Fraction of rows held out for testing, and the seed for all random operations.
TEST_SIZE = 0.2
SEED = 42

# Background removal keeps pixels above MASK_LEVEL times the threshold. CROP_FACTOR is the ratio
# of crop width to object size.
MASK_LEVEL = 0.99
CROP_FACTOR = 1.5

CATALOG_SCHEMA = (
    StructType()
    .add("obj_id", LongType())
    .add("alpha", DoubleType())
    .add("delta", DoubleType())
    .add("u", DoubleType())
    .add("g", DoubleType())
    .add("r", DoubleType())
    .add("i", DoubleType())
    .add("z", DoubleType())
    .add("run_id", LongType())
    .add("rerun_id", LongType())
    .add("cam_col", LongType())
    .add("field_id", LongType())
    .add("spec_obj_id", DecimalType(20, 0))
    .add("class", StringType())
    .add("redshift", DoubleType())
    .add("plate", LongType())
    .add("mjd", LongType())
    .add("fiber_id", LongType())
)

# For exports with identifiers in scientific notation (1.2376e+18). Cleaning drops these columns anyway.
TEXT_IDENTIFIER_SCHEMA = StructType(
    [
        StructField(field.name, StringType()) if field.name in IDENTIFIERS else field
        for field in CATALOG_SCHEMA
    ]
)

OBSERVATION_SCHEMA = StructType([StructField(ROW_ID, LongType()), *CATALOG_SCHEMA])

LABEL_SCHEMA = (
    StructType()
    .add("dr7objid", LongType())
    .add("ra_deg", DoubleType())
    .add("dec_deg", DoubleType())
    .add("gz2_class", StringType())
    .add("total_votes", LongType())
)

LINE_SCHEMA = (
    StructType()
    .add("line_id", LongType())
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("line", StringType())
)

FILE_SCHEMA = (
    StructType()
    .add("path", StringType())
    .add("modified_at", TimestampType())
    .add("content", BinaryType())
)

# Pixels are unsigned bytes, row-major from the top left, with interleaved RGB channels.
PICTURE_SCHEMA = (
    StructType()
    .add("height", IntegerType())
    .add("width", IntegerType())
    .add("channels", IntegerType())
    .add("pixels", BinaryType())
)

IMAGE_SCHEMA = StructType([StructField("asset_id", LongType()), *PICTURE_SCHEMA])
