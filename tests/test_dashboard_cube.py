import pytest
from pyspark.sql import functions as F

from fieldstats.functions.timeparts import utc_date
from fieldstats.operators import dashboard_cube as DC
from fieldstats.operators import explore as E
from fieldstats.plans import dashboard as D
from fieldstats.session import fresh_folder
from tests.sqlcheck import canonical

FILTERS = [
    {},
    {"crops": ["Wheat"]},
    {"crops": ["Wheat", "Rice"], "regions": ["North"]},
    {"start": "2024-10-01", "end": "2024-10-31"},
    {"crops": ["no such crop"]},
]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def prepared(request, spark):
    data_dir = request.getfixturevalue(request.param)
    cube = D.dashboard_cube(spark, data_dir, fresh_folder(spark, "cube"))
    return data_dir, D.rows(spark, data_dir), cube


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-9)
            else:
                assert u == v


@pytest.mark.parametrize("filters", FILTERS)
def test_kpis_from_cube_equal_rows(prepared, filters):
    _, rows, cube = prepared
    direct = E.kpi_summary(E.apply_filters(rows, **filters)).collect()
    cubed = DC.kpi_summary(DC.filter_cube(cube, **filters)).collect()
    assert [tuple(r) for r in cubed] == [tuple(r) for r in direct]


def test_leaders_bounds_and_choices_from_cube(prepared):
    _, rows, cube = prepared
    _close([tuple(r) for r in DC.kpi_leaders(cube).collect()], [tuple(r) for r in E.kpi_leaders(rows).collect()])
    assert canonical(DC.date_bounds(cube)) == canonical(E.date_bounds(rows))
    assert canonical(DC.distinct_values(cube)) == canonical(E.distinct_values(rows))


@pytest.mark.parametrize("period", ["D", "W", "M"])
def test_timeline_from_cube(prepared, period):
    _, rows, cube = prepared
    _close(canonical(DC.yield_timeline(cube, period), 12), canonical(E.yield_timeline(rows, period), 12))


def test_period_change_from_cube(prepared):
    _, rows, cube = prepared
    _close(canonical(DC.kpi_period_change(cube), 12), canonical(E.kpi_period_change(rows), 12))


def test_cube_is_small(prepared):
    _, rows, cube = prepared
    days = rows.select(utc_date(F.col("Date"))).distinct().count()
    assert cube.count() <= days * cube.select("Crop_Type", "Region").distinct().count()
    assert cube.count() < rows.count()
