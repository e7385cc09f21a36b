"""Fixed mappings between category names and codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, substring, try_element_at

from starsieve.domain import CLASS_CODES, COARSE_CLASSES


def _map_lookup(key: Column | str, mapping: Mapping) -> Column:
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_col, key)


def encode_category(
    name: Column | str, codes: Mapping[str, int] = CLASS_CODES
) -> Column:
    """Return the code for an exact name match, or null. Codes never depend on the data."""
    return _map_lookup(name, codes)


def decode_category(
    code: Column | str, codes: Mapping[str, int] = CLASS_CODES
) -> Column:
    """Return the category name for a code, or null if the code is unknown."""
    return _map_lookup(code, {value: name for name, value in codes.items()})


def label_family(label: Column | str) -> Column:
    """Return the first character of a morphology label, without normalising it."""
    return substring(label, 1, 1)


def coarse_class(
    label: Column | str, classes: Mapping[str, str] = COARSE_CLASSES
) -> Column:
    """Return the coarse class for a morphology label, or null for an unknown family."""
    return _map_lookup(label_family(label), classes)
