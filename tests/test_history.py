"""Forecast history, replay and spells: hand-worked runs and laws.

All forecasts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from cases import A

from meshcast.operators import spells

OLD, NEW = (f"202409{d}080000-20240910000000-max_temp_point.geojson" for d in ("08", "09"))


def test_spells_cross_months_and_end_at_missing_days(spark):
    lows = {"20231230": -1, "20231231": -3, "20240101": -2, "20240103": -5, "20240104": 0, "20240105": None}
    state = spark.createDataFrame([(d, *A, t, 40 if d == "20240104" else 34) for d, t in lows.items()],
                                  "valid_date string, lon double, lat double, min_temp int, max_temp int")
    rows = sorted((r.kind, str(r.start_date), str(r.end_date), r.n_days, r.extreme)
                  for r in spells.frost_and_heat(state).collect())
    assert rows == [("frost", "2023-12-30", "2024-01-01", 3, -3), ("frost", "2024-01-03", "2024-01-03", 1, -5),
                    ("heat", "2024-01-04", "2024-01-04", 1, 40)]
