from datetime import datetime

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import INF, NAN, assert_same_rows, collect_tuples
from vitrine.operators import histograms


def make_values_df(spark, values):
    return spark.createDataFrame(
        [(value,) for value in values], "`v.x` double"
    ).coalesce(2)


def numpy_bins(values, n_bins):
    counts, edges = np.histogram(values, bins=n_bins)
    return [
        (i, float(edges[i]), float(edges[i + 1]), int(counts[i])) for i in range(n_bins)
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(-40, 40).map(lambda tenths: tenths / 10), max_size=60),
    st.integers(1, 40),
)
@example([tenths / 10 for tenths in range(11)], 10)
@example([3.0, 3.0], 2)
@example([], 2)
def test_histogram_matches_numpy_at_bin_edges(spark, values, n_bins):
    result = histograms.column_histograms(
        make_values_df(spark, [*values, None, NAN, INF, -INF]), ["v.x"], n_bins
    )
    assert collect_tuples(result, "bin", "lo", "hi", "n") == numpy_bins(values, n_bins)


def test_sweep_matches_numpy_for_every_bin_count(spark):
    values = [hundredths / 100 for hundredths in range(-30, 271)] + [0.5] * 40
    sweep = histograms.histogram_sweep(
        make_values_df(spark, [*values, None, NAN, INF]), "v.x", 60
    )
    expected = [
        (n_bins, *row) for n_bins in range(1, 61) for row in numpy_bins(values, n_bins)
    ]
    assert collect_tuples(sweep, "n_bins", "bin", "lo", "hi", "n") == expected


def test_sweep_density_is_null_for_all_null_input(spark):
    sweep = histograms.histogram_sweep(make_values_df(spark, [None]), "v.x", 2)
    expected = [(1, 0, 1.0, 0, None), (2, 0, 0.5, 0, None), (2, 1, 1.0, 0, None)]
    assert collect_tuples(sweep, "n_bins", "bin", "hi", "n", "density") == expected


def test_range_and_normalized_density_are_computed_per_group(spark):
    groups = {1: [0.0, 1.0, 2.0, 3.0, 4.0, NAN], 2: [None, INF], 3: [1e17, 1e17]}
    rows = [
        (group, row_id, value)
        for group, values in groups.items()
        for row_id, value in enumerate(values)
    ]
    result = histograms.grouped_histograms(
        spark.createDataFrame(rows, "g int, id int, x double"), ["g"], "x", "id", 2
    )
    assert_same_rows(
        collect_tuples(result, "g", "bin", "n", "density", "axis_limit"),
        [
            (1, 0, 2, 0.2, 3.3),
            (1, 1, 3, 0.3, 3.3),
            (3, 0, 0, None, 2.2),
            (3, 1, 2, None, 2.2),
        ],
    )


def test_count_by_hour_includes_empty_hours(spark):
    rows = [
        (datetime(2024, 3, 10, 2, 30), True),
        (datetime(2024, 3, 11, 2, 59, 59), None),
        (None, True),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, ok boolean")
    counts = histograms.count_by_hour(df, "ts", n_ok=F.col("ok"))
    assert collect_tuples(counts) == [
        (hour, 2, 1) if hour == 2 else (hour, 0, 0) for hour in range(24)
    ]


def test_rejects_invalid_bin_count_and_hour(spark):
    df = make_values_df(spark, [1.0])
    with pytest.raises(ValueError, match="at least one bin"):
        histograms.grouped_histograms(df, [], "v.x", "v.x", 0)
    with pytest.raises(ValueError, match="at least one bin"):
        histograms.column_histograms(df, ["v.x"], -1)
    with pytest.raises(ValueError, match="0 to 23"):
        histograms.in_hour(F.col("ts"), 24)
