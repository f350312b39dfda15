"""The hand-worked ingest case, replays, splits and redeliveries, and the load rules' edge cases."""

from __future__ import annotations

import os

from cases import A, B, feature, hand_rows, landing_df, landing_row
from meshcast.operators import forecast, landing as lops


def rules_of(spark, rows):
    found = lops.validate(landing_df(spark, rows)).collect()
    return {(r.file_name, r.rule) for r in found}


def test_value_rules(spark):
    name = "20240909080000-20240910000000-max_temp_point.geojson"
    for text in ("21", "21.0", "-0", None):
        assert not rules_of(spark, [landing_row("r", name, [feature(A, text)])]), text
    for text in ("21.5", "", "NaN", "n/a", " 21", "+5", "1e3", "2147483648"):
        assert rules_of(spark, [landing_row("r", name, [feature(A, text)])]) == {(name, "bad_value")}, text


def test_geometry_rules(spark):
    name = "20240909080000-20240910000000-max_temp_point.geojson"
    line = {"type": "Feature", "geometry": {"type": "LineString", "coordinates": None}, "properties": {"value": "1"}}
    three = {"type": "Feature", "geometry": {"type": "Point", "coordinates": [1.0, 2.0, 3.0]},
             "properties": {"value": "1"}}
    for feats in ([feature(None, "1")], [line], [three], [feature((1.0,), "1")]):
        assert rules_of(spark, [landing_row("r", name, feats)]) == {(name, "bad_geometry")}


def test_name_and_body_rules(spark):
    for name in ("--.geojson", "points-0.geojson", "20240909080000-20240910000000-rain_point.geojson",
                 "20240909080000-20240231000000-min_temp_point.geojson"):
        assert rules_of(spark, [landing_row("r", name, [feature(A, "1")])]) == {(name, "bad_name")}
    name = "20240909080000-20240910000000-min_temp_point.geojson"
    assert rules_of(spark, [landing_row("r", name, None, doc_type=None, body="")]) == {(name, "bad_body")}
    # Partial downloads are not landed files at all.
    assert not rules_of(spark, [landing_row("r", name + ".part", None, doc_type=None, body="{")])


def test_winner_keeps_stamp_of_null(spark):
    landing = landing_df(spark, hand_rows())
    files = lops.accepted_files(landing)
    routed = forecast.with_stamps(forecast.route_measures(lops.cells(landing, files)), files)
    routed = {(r.valid_date, r.lon, r.lat): r for r in routed.collect()}
    b = routed[("20240910",) + B]
    assert b.max_temp is None and b.max_temp_stamp == "2024090920000020240910000000"
    assert b.min_temp is None and b.min_temp_stamp is None
    assert routed[("20240910",) + A].max_temp == 33
