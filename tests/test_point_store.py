import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    INF,
    NAN,
    NO_BROADCAST,
    assert_same_rows,
    make_df,
    session_settings,
    collect_tuples,
)
from tests.test_selections import (
    make_point_rows,
    make_selection_rows,
    make_pick_selection,
)
from vitrine.operators.selections import held_points
from vitrine.sources.point_store import PointStore, with_z_value
from vitrine.sources.tables import write_table


def make_box_selection(*corners, **overrides):
    return {"kind": "box", "box": tuple(map(float, corners)), **overrides}


def test_z_order_groups_points_by_quadrant(spark):
    corners = [(-1.0, -1.0), (1.0, -1.0), (-1.0, 1.0), (1.0, 1.0)]
    quadrant_points = [
        (x * scale, y * scale * 1e9) for x, y in corners for scale in (1, 2, 3)
    ]
    points_df = make_df(
        spark,
        "points",
        make_point_rows([*quadrant_points, *[(0.0, 0.0)] * 3, (NAN, 0.0), (0.0, None)]),
    )
    z_values = [z for _, z in collect_tuples(with_z_value(points_df, "z"), "pos", "z")]
    assert [z >> 60 for z in z_values[:12]] == sorted([0, 1, 2, 3] * 3) and z_values[
        -2:
    ] == [None, None]


def test_small_distant_selections_prune_most_files_of_large_plot(spark, folder):
    x, y = (
        F.pmod(F.xxhash64("id", F.lit(axis)), F.lit(10**6)) / 10**6 for axis in "xy"
    )
    points_df = spark.range(64_000).select(
        F.col("id").alias("point_id"),
        F.lit(1).cast("bigint").alias("plot_id"),
        F.col("id").alias("pos"),
        F.when(F.col("id") == 0, 1e300).otherwise(x).alias("x"),
        (y * 1e9).alias("y"),
    )
    store = PointStore.write(points_df, folder, rows_per_file=1000)
    selections_df = make_df(
        spark,
        "selections",
        make_selection_rows(
            [
                make_box_selection(0.1, 1e8, 0.12, 1.2e8),
                make_box_selection(0.9, 8e8, 0.92, 8.2e8),
            ]
        ),
    )
    assert len(list(Path(folder).glob("points/*.parquet"))) >= 64
    assert len(store.points_near(selections_df).inputFiles()) <= 8
    selected_rows = collect_tuples(store.held_points(selections_df))
    assert selected_rows and selected_rows == collect_tuples(
        held_points(selections_df, points_df)
    )
    assert (
        collect_tuples(
            store.held_points(
                make_df(
                    spark,
                    "selections",
                    make_selection_rows([make_box_selection(-2, -2, -1, -1)]),
                )
            )
        )
        == []
    )


def test_store_preserves_edge_case_points_and_matches_unindexed_table(spark, folder):
    rng = random.Random(0)
    values = [None, NAN, INF, -INF, 1.7e308, -1.7e308, -0.0, *map(float, range(8))]
    random_plots = [
        [(rng.choice(values), rng.choice(values)) for _ in range(200)] for _ in range(3)
    ]
    plots = [*random_plots, [(2.0, 2.0)] * 600, [(NAN, 1.0)] * 5]
    rows = [
        point
        for plot_id, plot in enumerate(plots, 1)
        for point in make_point_rows(plot, plot_id)
    ]
    points_df = make_df(spark, "points", [*rows, {"point_id": 0, "x": 1.0, "y": 1.0}])
    shapes = [
        make_box_selection(*rng.choices(range(8), k=4), plot_id=rng.randint(1, 6))
        for _ in range(12)
    ]
    shapes += [
        make_box_selection(2, 2, 2, 2, plot_id=4),
        make_box_selection(0, 0, NAN, 9),
        make_pick_selection(0, 4, plot_id=5),
        {"kind": "clear"},
    ]
    shapes += [
        {"kind": "lasso", "polygon": [(0.5, 0.5), (6.5, 1.5), (3.5, 6.5)], "plot_id": 2}
    ]
    selections_df = make_df(spark, "selections", make_selection_rows(shapes))
    with session_settings(spark, NO_BROADCAST):
        store = PointStore.write(points_df, folder, rows_per_file=100)
        assert_same_rows(
            collect_tuples(store.held_points(selections_df)),
            collect_tuples(held_points(selections_df, points_df)),
        )
    saved_df = spark.read.parquet(f"{folder}/points")
    assert_same_rows(collect_tuples(saved_df), collect_tuples(points_df))
    assert max(
        collect_tuples(saved_df.groupBy("_metadata.file_name").count(), "count")
    ) < (200,)


def test_empty_store_returns_no_rows_and_partially_overwritten_store_raises(
    spark, folder
):
    selections_df = make_df(
        spark, "selections", make_selection_rows([make_box_selection(0, 0, 1, 1)])
    )
    store = PointStore.write(make_df(spark, "points", []), folder)
    assert collect_tuples(store.held_points(selections_df)) == []
    write_table(
        make_df(spark, "points", make_point_rows([(0.5, 0.5)])), folder, "points"
    )
    with pytest.raises(FileNotFoundError):
        store.held_points(selections_df)
