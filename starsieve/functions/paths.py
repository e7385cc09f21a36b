"""Extract path components and asset ids from slash-separated file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring_index

# Up to 18 digits always fit in a bigint.
_ASSET_FILE_PATTERN = r"\A([0-9]{1,18})(?:\.[^.]*)?\z"
_PICTURE_FILE_PATTERN = r"\A([0-9]{1,18})\.(?i:jpg|jpeg|png)\z"


def file_name(path: Column | str) -> Column:
    """Return the file name (the text after the last slash)."""
    return substring_index(path, "/", -1)


def folder(path: Column | str) -> Column:
    """Return the parent directory, or an empty string for a top-level file."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def extension(path: Column | str) -> Column:
    """Return the file extension without the dot, or an empty string if there is none."""
    return regexp_extract(path, r"\.([^./]*)\z", 1)


def asset_id(path: Column | str) -> Column:
    """Parse the numeric asset id from a file name with any extension, or return null."""
    return regexp_extract(file_name(path), _ASSET_FILE_PATTERN, 1).try_cast("bigint")


def picture_asset_id(path: Column | str) -> Column:
    """Parse the numeric asset id from a file name with a JPEG or PNG extension, or return null."""
    return regexp_extract(file_name(path), _PICTURE_FILE_PATTERN, 1).try_cast("bigint")
