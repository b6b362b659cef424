import random

import pytest

from foldwright.functions.values import value_to_string
from tests.support import rows, table


@pytest.mark.parametrize("kind", ["double", "float"])
def test_fast_path_matches_regex_number_formatting(spark, kind):
    rng = random.Random(0)
    numbers = [0.001, 0.002, 0.1, 1.0, -7.0, 100.0, 9_999_999.0]
    numbers += [
        round(10 ** rng.uniform(-2.9, 6.9), rng.randint(3, 20)) for _ in range(5000)
    ]
    df = table(spark, f"x {kind}", [(number,) for number in numbers])
    regex_expr = (
        r"regexp_replace(string(CAST(x AS DECIMAL(38, 21))), r'(\.\d+?)0*$', '$1')"
    )
    fast_path_expr = value_to_string(df.schema["x"]).replace(
        "regexp_replace(", "concat('slow', "
    )
    assert rows(df.selectExpr("x", fast_path_expr)) == rows(
        df.selectExpr("x", regex_expr)
    )


def test_numbers_just_outside_fast_path_range_avoid_scientific_notation(spark):
    df = table(spark, "x double", [(0.0009,), (1e7,)])
    assert rows(df.selectExpr(value_to_string(df.schema["x"]))) == [
        ("0.0009",),
        ("10000000.0",),
    ]
