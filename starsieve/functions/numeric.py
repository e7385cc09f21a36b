"""Rounding functions for double columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starsieve.functions.sql import number, quote

DOUBLE_BITS = 53

# Statistics equal to this many decimal places differ only by floating-point error and rank as ties.
TIE_DECIMALS = 12


def round_half_even(name: str, decimals: int) -> Column:
    """Round a column as NumPy does; ``round`` and ``bround`` use decimal arithmetic and can differ."""
    factor = number(10**decimals)
    return expr(f"rint({quote(name)} * {factor}) / {factor} + 0D")


def round_to_bits(name: str, bits: int) -> Column:
    """Round a column to ``bits`` significant bits using Veltkamp splitting.

    Rounding is monotonic, so this buckets any column into ordered ranges without first computing
    its min and max. Buckets are narrow near zero and there are at most
    ``2 ** (bits + 11)`` of them. Values that could overflow are clamped to the outermost bucket.
    """
    clamped = f"least(greatest({quote(name)}, -1e290D), 1e290D)"
    scaled = f"{clamped} * {number(2 ** (DOUBLE_BITS - bits) + 1)}"
    return expr(f"{scaled} - ({scaled} - {clamped})")
