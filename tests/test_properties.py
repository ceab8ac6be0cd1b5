"""Property-based tests for invariants that must hold for any input."""

import csv
import datetime
import io
import itertools
from decimal import Decimal
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.functions.metrics import error_pct
from demandcast.sources import schemas
from tests.helpers import assert_same_rows, make_df

few_examples = settings(max_examples=5, deadline=None, database=None)

names = st.text(
    st.one_of(
        st.sampled_from(' ",;\\'), st.characters(codec="utf-8", min_codepoint=32)
    ),
    min_size=1,
)
amounts = st.none() | st.integers(-(10**17) + 1, 10**17 - 1).map(
    lambda cents: Decimal(cents).scaleb(-2)
)
counts = st.none() | st.integers(-(10**15) + 1, 10**15 - 1)
records = st.tuples(
    st.dates(datetime.date(1900, 1, 1)), names, counts, amounts, amounts
)


def create_sales_lines_df(spark, lines):
    return make_df(
        spark,
        schemas.SALES_FILE_LINES,
        [("f", line_no, line) for line_no, line in enumerate(lines, 2)],
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(1, 10**11), st.integers(-4000, 4000), st.integers(-1, 1)),
        min_size=30,
    )
)
def test_error_pct_is_exact_at_and_near_rounding_ties(spark, cases):
    totals = [
        (2000 * scale, half_steps * scale + offset)
        for scale, half_steps, offset in cases
    ]
    result_df = make_df(spark, "actual long, pred long", totals).withColumn(
        "pct", error_pct("actual", "pred")
    )
    expected = [
        (actual, pred, float(round(Fraction(100 * (pred - actual), actual), 1)))
        for actual, pred in totals
    ]
    assert_same_rows(result_df, expected, tolerance=0)
