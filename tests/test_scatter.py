import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import INF, NAN, make_df, collect_tuples
from vitrine.operators import scatter
from vitrine.plans import plots
from vitrine.sources.tables import read_table


def test_invalid_coordinates_and_marker_sizes_become_null(spark):
    values = [
        (100.0, 16.0),
        (0.0, 4.0),
        (-1.0, 0.0),
        (NAN, -1.0),
        (INF, INF),
        (None, NAN),
    ]
    rows = [
        {"point_id": n, "plot_id": 1, "x": x, "y": x, "size": size}
        for n, (x, size) in enumerate(values)
    ]
    rows.append({"point_id": 6, "plot_id": 2, "size": 0.0})
    plot_df = scatter.build_plot_points(
        make_df(spark, "points", rows), log_y=True, max_marker=8
    )
    assert collect_tuples(plot_df, "point_id", "plot_x", "plot_y", "marker") == [
        (0, 100.0, 2.0, 8.0),
        (1, 0.0, None, 4.0),
        (2, -1.0, None, 0.0),
        *((point_id, None, None, None) for point_id in range(3, 7)),
    ]


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    pos = F.col("id")
    points_df = spark.range(9000).select(
        (pos * 4096).alias("point_id"),
        (pos >= 30).cast("bigint").alias("plot_id"),
        F.when(pos % 3 == 0, NAN).otherwise(pos).alias("x"),
        F.when(pos != 1, 0.0).alias("y"),
    )
    sample = collect_tuples(
        scatter.sample_plots(points_df), "plot_id", "n_drawable", "point_id"
    )
    assert [row[:2] for row in sample] == [(0, 19)] * 19 + [(1, 5980)] * 200
    normalized_positions = np.array(
        [point_id / 4096 / 9000 for _, _, point_id in sample[19:]]
    )
    assert np.abs(normalized_positions - np.arange(200) / 200).max() < 0.12
    assert (
        collect_tuples(
            scatter.sample_plots(points_df.repartition(5)),
            "plot_id",
            "n_drawable",
            "point_id",
        )
        == sample
    )
    assert (
        collect_tuples(
            scatter.sample_plots(points_df, seed=1), "plot_id", "n_drawable", "point_id"
        )
        != sample
    )


def test_every_plot_in_shared_dataset_is_sampled(spark, data_dir):
    points_pdf = read_table(spark, data_dir, "points").toPandas()
    finite_pdf = points_pdf[np.isfinite(points_pdf.x) & np.isfinite(points_pdf.y)]
    sample_pdf = plots.scatter_sample(spark, data_dir).toPandas()
    assert (
        len(sample_pdf.merge(finite_pdf, on=["point_id", "plot_id", "x", "y"]))
        == len(sample_pdf)
        == sample_pdf.point_id.nunique()
    )
    assert (
        sample_pdf.groupby("plot_id").size().to_dict()
        == finite_pdf.groupby("plot_id").size().clip(upper=200).to_dict()
    )


def test_gaussian_mixture_matches_population_parameters(spark, data_dir):
    samples_pdf = (
        plots.gaussian_mixture(spark, data_dir).toPandas().sort_values("sample_no")
    )
    n = read_table(spark, data_dir, "points").count()
    assert samples_pdf.sample_no.tolist() == list(range(n))
    assert samples_pdf.population.tolist() == [1] * (2 * n // 7) + [2] * (
        4 * n // 7
    ) + [3] * (n - 2 * n // 7 - 4 * n // 7)
    for (_, group_pdf), population in zip(
        samples_pdf.groupby("population"), scatter.DEMO_POPULATIONS
    ):
        tolerance = 4 / len(group_pdf) ** 0.5
        assert abs(group_pdf.x.corr(group_pdf.y)) < tolerance
        for values, (mean, stddev) in (
            (group_pdf.x, population.x),
            (group_pdf.y, population.y),
        ):
            assert (values.mean(), values.std()) == pytest.approx(
                (mean, stddev), abs=stddev * tolerance
            )


@pytest.mark.parametrize("n_points", [0, 1, 20])
def test_gaussian_mixture_is_deterministic_for_any_size(spark, n_points):
    samples = collect_tuples(scatter.sample_gaussian_mixture(spark, n_points))
    assert len(samples) == n_points
    assert (
        collect_tuples(scatter.sample_gaussian_mixture(spark, n_points).coalesce(1))
        == samples
    )


def test_select_series_matches_null_key(spark):
    df = spark.createDataFrame(
        [("a", 1), (None, 2), (None, 2)], "key string, value int"
    )
    assert collect_tuples(scatter.select_series(df, "key", None, ["value"])) == [
        (2,),
        (2,),
    ]
