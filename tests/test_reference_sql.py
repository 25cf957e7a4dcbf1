"""Heat-map, code-weight and audit jobs against their reference SQL."""

import math

import pytest

from curbwatch.plans import distribution, distribution_sql, geo, geo_sql, telemetry, telemetry_sql
from tests import reference as ref

CASES = {
    "read_points": (geo.read_points, geo_sql.READ_POINTS_SQL),
    "make_points": (geo.make_points, geo_sql.MAKE_POINTS_SQL),
    "clip_to_envelope": (geo.clip_to_envelope, geo_sql.CLIP_TO_ENVELOPE_SQL),
    "bounding_box": (geo.bounding_box, geo_sql.BOUNDING_BOX_SQL),
    "pixelize": (geo.pixelize, geo_sql.PIXELIZE_SQL),
    "pixel_weights": (geo.pixel_weights, geo_sql.PIXEL_WEIGHTS_SQL),
    "max_pixel_weight": (geo.max_pixel_weight, geo_sql.MAX_PIXEL_WEIGHT_SQL),
    "heatmap_pixels": (geo.heatmap_pixels, geo_sql.HEATMAP_PIXELS_SQL),
    "cumulative_weights": (distribution.cumulative_weights, distribution_sql.CUMULATIVE_WEIGHTS_SQL),
    "duplicate_delivery_audit": (telemetry.duplicate_delivery_audit, telemetry_sql.DUPLICATE_DELIVERY_AUDIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, odd, name):
    job, sql = CASES[name]
    assert ref.same_rows(job(spark, odd), ref.duck(odd), sql) is None


def test_projection_agrees_to_rounding(spark, odd):
    got = {r.point_id: (r.mx, r.my) for r in geo.to_web_mercator(spark, odd).collect()}
    want = {r[0]: (r[1], r[2]) for r in ref.duck(odd).execute(geo_sql.TO_WEB_MERCATOR_SQL).fetchall()}
    assert set(got) == set(want)
    for k, (mx, my) in want.items():
        assert math.isclose(got[k][0], mx, rel_tol=1e-14) and math.isclose(got[k][1], my, rel_tol=1e-14)
