import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    INF,
    NAN,
    NO_BROADCAST,
    assert_same_rows,
    make_df,
    get_executed_plan,
    session_settings,
    collect_tuples,
    parse_utc,
)
from vitrine.functions.geometry import box_bounds
from vitrine.operators import selections as ops
from vitrine.operators.linked_axes import split_axis_histograms
from vitrine.plans import plots


def make_point_rows(coordinates, plot_id=1):
    return [
        {
            "point_id": 1000 * plot_id + pos,
            "plot_id": plot_id,
            "pos": pos,
            "x": x,
            "y": y,
        }
        for pos, (x, y) in enumerate(coordinates)
    ]


def make_selection_rows(shapes):
    defaults = {"plot_id": 1, "view_no": 0, "made_at": parse_utc("2024-03-01")}
    return [
        {"selection_id": selection_id, **defaults, **shape}
        for selection_id, shape in enumerate(shapes)
    ]


def make_pick_selection(*indices, **overrides):
    return {"kind": "pick", "indices": list(indices), **overrides}


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "salted"])
@pytest.mark.parametrize("max_without_grid", [0, 1000])
def test_selected_points_match_brute_force(spark, settings, max_without_grid):
    rng = random.Random(5)
    ticks = [tenths / 10 for tenths in range(-6, 7)]
    grid = [(x, y) for x in ticks for y in ticks]
    points = make_point_rows(
        [*grid, (None, 0.0), (0.0, NAN), (INF, 0.0), (0.0, -INF)]
    ) + make_point_rows(grid[:9], plot_id=2)
    triangle = [(-1.0, -1.0), (1.0, -1.0), (0.0, 1.0)]
    shapes = [
        {"kind": "lasso", "polygon": rng.choices(grid, k=rng.randint(2, 40))}
        for _ in range(80)
    ]
    shapes += [
        {"kind": "box", "box": tuple(rng.choices(ticks, k=4))} for _ in range(30)
    ]
    shapes += [
        {"kind": "lasso", "polygon": [*triangle, invalid_vertex]}
        for invalid_vertex in (None, (None, 0.0), (0.0, NAN), (INF, 0.0))
    ]
    shapes += [
        {"kind": "box", "box": (-1.0, -1.0, 1.0, invalid_bound)}
        for invalid_bound in (None, NAN, INF)
    ]
    shapes += [
        {"kind": "lasso", "polygon": [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]},
        {"kind": "lasso", "polygon": []},
    ]
    shapes += [{"kind": kind} for kind in ("box", "lasso", "pick", "clear")]
    shapes += [
        {
            "kind": "Box",
            "box": (-1.0, -1.0, 1.0, 1.0),
            "polygon": triangle,
            "indices": [0],
        }
    ]
    shapes += [
        make_pick_selection(3, 3, None, -1, 170, 9999),
        make_pick_selection(0, plot_id=2),
        make_pick_selection(0, plot_id=3),
    ]
    selections = make_selection_rows(shapes)

    with session_settings(spark, settings):
        selected_df = ops.held_points(
            make_df(spark, "selections", selections),
            make_df(spark, "points", points),
            (),
            max_without_grid,
        )
        actual = collect_tuples(selected_df, "selection_id", "point_id")
    assert actual == [
        (s["selection_id"], p["point_id"])
        for s in selections
        for p in points
        if brute_force.holds(s, p)
    ]


def test_grid_join_limits_candidates_to_same_cell_with_many_selections(spark, folder):
    # Coordinates grow exponentially, so a uniform grid would put nearly all points in one cell.
    grid_df = spark.range(200 * 200).selectExpr(
        "id AS point_id",
        "1L AS plot_id",
        "id AS pos",
        "id % 200 AS i",
        "id div 200 AS j",
    )
    grid_df.withColumns({"x": 2.0 ** F.col("i"), "y": 2.0 ** F.col("j")}).write.parquet(
        folder
    )
    points_df = spark.read.parquet(folder)
    box_expr = "struct(x AS x0, y AS y0, 2 * x AS x1, 2 * y AS y1) AS box"
    boxes_df = points_df.filter("i % 4 = 0 AND j % 4 = 0").selectExpr(
        "point_id AS selection_id", "plot_id", "'box' AS kind", box_expr
    )
    n_candidates = ops.grid_candidates(
        boxes_df.withColumn("_bounds", box_bounds(F.col("box"))), points_df
    ).count()
    assert n_candidates < 0.005 * 2500 * 200 * 200

    selected_df = ops.held_points(
        boxes_df.unionByName(
            make_df(spark, "selections", []), allowMissingColumns=True
        ),
        points_df,
    )
    offset_counts_df = selected_df.groupBy(
        F.col("point_id") - F.col("selection_id")
    ).count()
    assert collect_tuples(offset_counts_df) == [
        (offset, 2500) for offset in (0, 1, 200, 201)
    ]
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(x,1.0)" in get_executed_plan(selected_df)


def test_pick_selection_flags_and_coverage(spark):
    points_df = make_df(spark, "points", make_point_rows([(0.0, 0.0), (None, NAN)]))
    selections_df = make_df(
        spark,
        "selections",
        make_selection_rows(
            [
                make_pick_selection(1, 1, None),
                make_pick_selection(0, 1),
                make_pick_selection(),
                make_pick_selection(0, plot_id=2),
            ]
        ),
    )
    flagged_rows = collect_tuples(ops.split_by_picks(selections_df, points_df))
    assert [is_selected for _, _, is_selected in flagged_rows] == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]
    assert collect_tuples(ops.selection_coverage(selections_df, points_df)) == [
        (0, 1, 2, "some"),
        (1, 2, 2, "all"),
        (2, 0, 2, "none"),
        (3, 0, 0, "none"),
    ]


def test_cross_filter_uses_only_latest_selection_per_view(spark):
    points = [
        point
        for plot_id in (1, 2, 3)
        for point in make_point_rows([(0.0, 0.0)] * 4, plot_id)
    ]
    later_ts = parse_utc("2024-03-02")
    shapes = [
        make_pick_selection(0, 1, 2, made_at=later_ts),
        make_pick_selection(3),
        make_pick_selection(0, view_no=1),
        make_pick_selection(1, 2, 3, view_no=1),
    ]
    shapes += [make_pick_selection(0, view_no=2), {"kind": "clear", "view_no": 2}]
    shapes += [make_pick_selection(0, plot_id=2), {"kind": "clear", "plot_id": 2}]
    shapes += [
        make_pick_selection(0, plot_id=3),
        {"kind": "unknown", "plot_id": 3, "view_no": 1},
    ]
    filtered_df = ops.apply_cross_filters(
        make_df(spark, "selections", make_selection_rows(shapes)),
        make_df(spark, "points", points),
    )
    assert collect_tuples(filtered_df) == [(1001, 1, 2), (1002, 1, 2)]


def test_large_pick_selects_exactly_its_indices(spark):
    picked_indices = random.Random(0).sample(range(-500, 40_000), 10_000)
    points_df = spark.range(30_000).selectExpr(
        "id AS point_id", "1L AS plot_id", "id AS pos", "0D AS x", "0D AS y"
    )
    selected_df = ops.held_points(
        make_df(
            spark,
            "selections",
            make_selection_rows([make_pick_selection(*picked_indices)]),
        ),
        points_df,
    )
    assert collect_tuples(selected_df, "pos") == [
        (pos,) for pos in sorted(picked_indices) if 0 <= pos < 30_000
    ]


def test_filtered_points_are_exported_with_all_columns(spark, tmp_path):
    points = [
        {**point, "size": 2.0, "color": 'a,"b"\n'}
        for point in make_point_rows([(0.0, 0.0), (1.0, 1.0), (5.0, 5.0)])
    ]
    shapes = [
        {"kind": "box", "box": (2.0, 2.0, 0.0, 0.0)},
        make_pick_selection(1, 2, view_no=1),
    ]
    for name, rows in {
        "points": points,
        "selections": make_selection_rows(shapes),
    }.items():
        make_df(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_tuples(plots.csv_export(spark, str(tmp_path))) == [
        (1001, 1, 1, 1.0, 1.0, 2.0, 'a,"b"\n')
    ]


def test_histograms_are_split_only_for_partial_selections(spark, folder):
    points_df = make_df(
        spark,
        "points",
        make_point_rows([*((float(x), None) for x in range(5)), (NAN, INF)]),
    )
    picks = [
        make_pick_selection(0, 4),
        make_pick_selection(),
        make_pick_selection(*range(6)),
        make_pick_selection(*range(5)),
        make_pick_selection(5),
    ]
    selections_df = make_df(spark, "selections", make_selection_rows(picks))
    histograms_df = plots.link_histograms(points_df, selections_df, folder, n_bins=2)
    series = collect_tuples(
        histograms_df, "selection_id", "axis", "bin", "total", "selected", "unselected"
    )
    assert [row[1:4] for row in series] == [("x", 0, 2), ("x", 1, 3)] * 5
    assert [row[4:] for row in series] == [
        (1, -1),
        (1, -2),
        *[(0, 0)] * 4,
        (2, 0),
        (3, 0),
        (0, -2),
        (0, -3),
    ]

    saved_axes_df = spark.read.parquet(f"{folder}/axes")
    assert collect_tuples(
        split_axis_histograms(selections_df, points_df, saved_axes_df, n_bins=2)
    ) == collect_tuples(histograms_df)


@pytest.mark.parametrize("folder_per_selection", [False, True])
def test_export_preserves_values_and_rerun_overwrites_output(
    spark, folder, folder_per_selection
):
    colors = ["NA", " padded ", 'a,"b"', "two\nlines", "cr\r\nlf\r", "back\\", "", None]
    rows = [
        {**point, "color": color, "size": NAN}
        for point, color in zip(make_point_rows([(-INF, 0.1)] * 8), colors)
    ]
    points_df = make_df(spark, "points", rows)
    initial_selections_df = make_df(
        spark,
        "selections",
        make_selection_rows([make_pick_selection(0), make_pick_selection(1)]),
    )
    plots.export_selections(
        points_df, initial_selections_df, folder, folder_per_selection
    )
    rerun_selections_df = make_df(
        spark,
        "selections",
        make_selection_rows([make_pick_selection(*range(8)), make_pick_selection()]),
    )
    assert_same_rows(
        collect_tuples(
            plots.export_selections(
                points_df, rerun_selections_df, folder, folder_per_selection
            )
        ),
        [
            (0, 1000 + pos, -INF, 0.1, None, color or None, 8)
            for pos, color in enumerate(colors)
        ],
    )
