"""Small landing and archive inputs built inside tests.

All coordinates, values, runs and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from meshcast import schemas

A = (139.75, 35.5)
B = (135.5, 34.75)
C = (141.25, 43.0)
D = (142.5, 44.25)


def feature(point, value):
    geometry = None if point is None else {"type": "Point", "coordinates": list(point)}
    return {"type": "Feature", "geometry": geometry, "properties": {"value": value}}


def landing_row(run: str, name: str, feats, minute: int = 0, doc_type="FeatureCollection", body=None):
    return {"file_path": f"landing/run={run}/{name}", "landed_at": dt.datetime(2024, 9, 9, 12, minute),
            "doc_type": doc_type, "features": feats, "unparsed_body": body}


def landing_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDING_FILES)


# The four deliveries of the hand-worked ingest case, one run each, in arrival order.
HAND_FILES = [
    ("r1", "20240909080000-20240910000000-max_temp_point.geojson", [(A, "31"), (B, "29")]),
    ("r2", "20240909080000-20240910000000-min_temp_point.geojson", [(A, "24"), (C, "18")]),
    ("r3", "20240909200000-20240910000000-max_temp_point.geojson", [(A, "33"), (B, None)]),
    ("r4", "20240909200000-20240911000000-min_temp_point.geojson", [(C, "17"), (C, "16"), (D, "-2")]),
]

# Expected state per (valid_date, lon, lat): (min_temp, max_temp).
HAND_STATE = {
    ("20240910",) + A: (24, 33),
    ("20240910",) + B: (None, None),
    ("20240910",) + C: (18, None),
    ("20240911",) + C: (16, None),
    ("20240911",) + D: (-2, None),
}


def hand_rows(files=HAND_FILES):
    return [landing_row(run, name, [feature(p, v) for p, v in feats], minute=i)
            for i, (run, name, feats) in enumerate(files)]
