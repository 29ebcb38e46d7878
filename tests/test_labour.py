"""Unemployment pairing on made-up cube rows with repeated observations."""

from tests.builders import frame
from urnestat.plans.labour import unemployment_rates


def cube_row(geo, status, value, year=2016, **extra):
    r = {"geo": geo, "geo_object": "COM", "freq": "A", "pcs": "_T", "age": "Y15T64",
         "empsta_enq": status, "time_period": year, "obs_value": value}
    r.update(extra)
    return r


def test_repeated_observations_multiply_and_missing_sides_drop(spark):
    rows = ([cube_row("59001", "2", 10.0)] * 2 + [cube_row("59001", "1T2", 100.0)] * 3
            + [cube_row("59002", "2", 5.0)] + [cube_row(" 1001", "2", 1.0), cube_row("1001", "1T2", 0.0)]
            + [cube_row("59003", "2", 1.0, pcs="3"), cube_row("59003", "1T2", 4.0)]
            + [cube_row("5904 ", "2", None), cube_row("5904", "1T2", 8.0)])
    out = unemployment_rates(frame(spark, "labour_cube", rows)).collect()
    by_geo = {}
    for r in out:
        by_geo.setdefault(r.code_geo, []).append((r.nb_chomeurs, r.nb_actifs, r.taux_chomage))
    assert by_geo["59001"] == [(10.0, 100.0, 10.0)] * 6
    assert "59002" not in by_geo and "01001" not in by_geo and "59003" not in by_geo
    assert "05904" not in by_geo   # " 5904" pads to 05904, outside the department
    assert len(out) == 6
