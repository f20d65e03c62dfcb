"""Line ranges hold the same lines as the rows they are made from, and a stream keeps one range for a whole file."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwright.operators import line_ranges

LINES = "file_name STRING, line_no BIGINT"


def as_ranges(numbers):
    """Brute force: the runs of consecutive numbers."""
    numbers = sorted(set(numbers))
    starts = [n for n in numbers if n - 1 not in numbers]
    return [(s, next(n for n in numbers if n >= s and n + 1 not in numbers)) for s in starts]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(65520, 65550)), max_size=40), st.integers(0, 40))
def test_ranges_equal_runs_in_any_split(spark, rows, cut):
    parts = [line_ranges.ranges(spark.createDataFrame(p, LINES)) for p in (rows[:cut], rows[cut:])]
    both = line_ranges.merged(parts[0].union(parts[1]))
    expected = [(f, *r) for f in "ab" for r in as_ranges(n for g, n in rows if g == f)]
    assert sorted(tuple(r) for r in both.collect()) == expected
    asked = spark.createDataFrame([(f, n) for f in "ab" for n in range(65518, 65553)], LINES)
    assert {tuple(r) for r in line_ranges.outside(asked, both).collect()} == {tuple(r) for r in asked.collect()} - set(rows)
