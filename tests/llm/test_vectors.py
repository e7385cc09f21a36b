import math

import pytest

from starsieve.llm.permutations import filter_valid_embeddings
from starsieve.llm.vectors import exact_deviation, is_finite
from starsieve.sources.tables import create_small_table
from tests.llm.support import assert_same_rows

NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)


@pytest.mark.parametrize(("entry", "huge"), [("float", 3e38), ("double", 1e308)])
def test_non_finite_element_at_any_position_invalidates_vector(spark, entry, huge):
    valid = [[huge, -huge], [0.0, -1.0], [0.0, 1 / huge]]
    zero = [[0.0, -0.0]]
    invalid = [
        None,
        [],
        *([x, 1.0][::step] for x in NON_FINITE_VALUES for step in (1, -1, 2)),
    ]
    vectors = valid + zero + invalid
    df = create_small_table(
        spark, enumerate(vectors), f"vec_id long, embedding array<{entry}>"
    )
    expected_finite = [(i, i < len(valid + zero)) for i in range(len(vectors))]
    assert_same_rows(df.select("vec_id", is_finite("embedding")), expected_finite)
    assert_same_rows(
        filter_valid_embeddings(df).select("vec_id"), [(i,) for i in range(len(valid))]
    )


def test_integer_vectors_without_nulls_are_finite(spark):
    df = create_small_table(
        spark, enumerate([[2**63 - 1, -1], [1, None]]), "id long, x array<long>"
    )
    assert_same_rows(df.select("id", is_finite("x")), [(0, True), (1, False)])


@pytest.mark.parametrize(("n", "centre"), [(1, 0), (7, -(2**62)), (10**9, 10**12)])
def test_deviations_are_exact_or_null_on_long_overflow(spark, n, centre):
    totals = [n * centre + n // 2, -3]
    limit = math.isqrt(2**63) // n
    offsets = [0, -1, limit - 1, limit, limit + 1, 2**32, 2**62, 2**63 - 1 - centre]
    points = [[centre + offset, 0] for offset in offsets]
    deviations = [
        sum((n * x - total) ** 2 for x, total in zip(point, totals)) for point in points
    ]
    expected = [deviation if deviation < 2**63 else None for deviation in deviations]
    df = create_small_table(spark, enumerate(points), "id long, x array<long>")
    assert_same_rows(
        df.select("id", exact_deviation("x", n, totals)), enumerate(expected)
    )
