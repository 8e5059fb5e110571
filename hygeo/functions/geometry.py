"""Geometry as plain columns.

A point is ``struct<x:double, y:double>`` with x = longitude and y = latitude in degrees, or
Web Mercator metres after projection. A polygon is ``array<array<point>>``: closed rings, the
shell first and holes after it. Everything here is a built-in expression or a higher-order
function over arrays, so it stays inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hygeo.functions.text import strip_ws
from hygeo.schema import MERCATOR_RADIUS_M, METRES_PER_DEGREE, SPHERE_RADIUS_M

# Polygon WKT grammar: keyword in any case, one or more rings of "x y" pairs of plain decimals.
# The outline, with each ring reduced to "()", and each point are matched on their own, so the
# number of points is not limited by the depth of a pattern match.
_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
POLYGON_OUTLINE = r"(?i)^\s*POLYGON\s*\(\s*\(\)(?:\s*,\s*\(\))*+\s*\)\s*$"
_PT = rf"{_NUM}\s+{_NUM}"
POINT_PAIR = rf"^\s*{_PT}\s*$"


def point(x: Column, y: Column) -> Column:
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def parse_polygon_wkt(wkt: Column) -> Column:
    """``struct<valid, shape, n_points>`` for a POLYGON WKT text.

    Valid text has rings of at least four points whose last point equals the first. Invalid
    text gives ``valid = false`` with a null shape and point count.
    """
    ring_texts = F.regexp_extract_all(wkt, F.lit(r"\(([^()]*)\)"), 1)

    def parse_point(p: Column) -> Column:
        xy = F.split(strip_ws(p), r"\s+")
        return point(F.get(xy, 0), F.get(xy, 1))

    rings = F.transform(ring_texts, lambda r: F.transform(F.split(strip_ws(r), r"\s*,\s*"), parse_point))
    closed = F.forall(rings, lambda r: (F.size(r) >= 4) & (F.get(r, 0) == F.element_at(r, -1)))
    outline = F.regexp_replace(wkt, r"\([^()]*+\)", "()").rlike(POLYGON_OUTLINE)
    pairs = F.forall(ring_texts, lambda r: F.forall(F.split(r, ","), lambda p: p.rlike(POINT_PAIR)))
    valid = F.coalesce(outline & pairs & closed, F.lit(False))
    n_points = F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r))
    return F.struct(valid.alias("valid"), F.when(valid, rings).alias("shape"),
                    F.when(valid, n_points).alias("n_points"))


def shape_points(shape: Column) -> Column:
    return F.flatten(shape)


def envelope(shape: Column) -> Column:
    """``struct<xmin, xmax, ymin, ymax>`` over all points of all rings."""
    pts = shape_points(shape)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("xmin"), F.array_max(xs).alias("xmax"),
                    F.array_min(ys).alias("ymin"), F.array_max(ys).alias("ymax"))


def _ring_sum(ring: Column, term) -> Column:
    """|sum of ``term(a, b)``| over consecutive points of a closed ring."""
    n_edges = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.abs(F.aggregate(F.sequence(F.lit(0), n_edges), F.lit(0.0), lambda acc, i: F.when(
        i < n_edges, acc + term(F.get(ring, i), F.get(ring, i + 1))).otherwise(acc)))


def _ring_measure(ring: Column) -> Column:
    """|sum of (lambda2 - lambda1)(sin phi1 + sin phi2)/2| over consecutive points, radians."""
    return _ring_sum(ring, lambda a, b: (F.radians(b["x"]) - F.radians(a["x"])) * (
        F.sin(F.radians(a["y"])) + F.sin(F.radians(b["y"]))) / 2)


def plane_area(shape: Column) -> Column:
    """Area in the plane of the coordinates, in their unit squared: the shell's minus its holes'."""
    def ring_area(ring):
        y0 = F.get(ring, 0)["y"]
        return _ring_sum(ring, lambda a, b: (b["x"] - a["x"]) * ((a["y"] - y0) + (b["y"] - y0)) / 2)
    areas = F.transform(shape, ring_area)
    return F.get(areas, 0) - F.aggregate(F.slice(areas, 2, F.size(areas)), F.lit(0.0), lambda acc, m: acc + m)


def geodesic_area_km2(shape: Column) -> Column:
    """Area on the sphere: the shell's measure minus its holes', in square kilometres."""
    measures = F.transform(shape, _ring_measure)
    holes = F.aggregate(F.filter(measures, lambda m, i: i > 0), F.lit(0.0), lambda acc, m: acc + m)
    return (F.get(measures, 0) - holes) * (SPHERE_RADIUS_M * SPHERE_RADIUS_M) / 1e6


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres on a sphere of the mean earth radius."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    s_phi = F.sin((p2 - p1) / 2)
    s_lam = F.sin((F.radians(lon2) - F.radians(lon1)) / 2)
    a = s_phi * s_phi + F.cos(p1) * F.cos(p2) * s_lam * s_lam
    return 2 * SPHERE_RADIUS_M * F.asin(F.sqrt(a))


def mercator_x(lon: Column) -> Column:
    return F.radians(lon) * MERCATOR_RADIUS_M


def mercator_y(lat: Column) -> Column:
    return F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2)) * MERCATOR_RADIUS_M


def mercator_lon(mx: Column) -> Column:
    return F.degrees(mx / MERCATOR_RADIUS_M)


def mercator_lat(my: Column) -> Column:
    return F.degrees(2 * F.atan(F.exp(my / MERCATOR_RADIUS_M)) - F.lit(math.pi / 2))


def mercator_ring_to_degrees(cx: Column, cy: Column, radius: Column, n_sides: int,
                             start_deg: float) -> Column:
    """One closed ring of a regular ``n_sides``-gon around a Mercator centre, in degrees."""
    k = F.sequence(F.lit(0), F.lit(n_sides))

    def vertex(i):
        ang = F.radians(F.lit(start_deg) + (i % n_sides) * (360.0 / n_sides))
        return point(mercator_lon(cx + radius * F.cos(ang)), mercator_lat(cy + radius * F.sin(ang)))
    return F.array(F.transform(k, vertex))


def hexagon_shape(cx: Column, cy: Column, circumradius: Column) -> Column:
    """Pointy-top hexagon (vertices at 30 + 60k degrees) around a Mercator centre, in degrees."""
    return mercator_ring_to_degrees(cx, cy, circumradius, 6, 30.0)


def circle_shape(cx: Column, cy: Column, radius: Column) -> Column:
    """32-sided circle in Mercator units around a Mercator centre, returned in degrees."""
    return mercator_ring_to_degrees(cx, cy, radius, 32, 0.0)


def _no_edges() -> Column:
    return F.struct(F.lit(0).alias("c"), F.lit(False).alias("on"))


def _edge_test(acc: Column, a: Column, b: Column, px: Column, py: Column) -> Column:
    """``struct<c, on>`` after one more edge: how many edges a ray going east from the point crosses,
    and whether the point lies on one."""
    ax, ay, bx, by = a["x"], a["y"], b["x"], b["y"]
    straddles = (ay > py) != (by > py)
    crosses = F.when(straddles, px < (bx - ax) * (py - ay) / (by - ay) + ax).otherwise(False)
    on = (((bx - ax) * (py - ay) - (by - ay) * (px - ax)) == 0) \
        & px.between(F.least(ax, bx), F.greatest(ax, bx)) \
        & py.between(F.least(ay, by), F.greatest(ay, by))
    return F.struct((acc["c"] + F.when(crosses, 1).otherwise(0)).alias("c"), (acc["on"] | on).alias("on"))


def _ring_test(ring: Column, px: Column, py: Column) -> Column:
    return F.aggregate(F.sequence(F.lit(0), F.size(ring) - 2), _no_edges(),
                       lambda acc, i: _edge_test(acc, F.get(ring, i), F.get(ring, i + 1), px, py))


def strictly_inside(px: Column, py: Column, shape: Column) -> Column:
    """True when the point is inside the shell and neither inside nor on any hole.

    Points on an edge or vertex of any ring are outside. Ring orientation does not matter.
    """
    tests = F.transform(shape, lambda r: _ring_test(r, px, py))
    shell = F.get(tests, 0)
    in_shell = ((shell["c"] % 2) == 1) & ~shell["on"]
    clear_of_holes = F.forall(F.filter(tests, lambda t, i: i > 0),
                              lambda t: ((t["c"] % 2) == 0) & ~t["on"])
    return F.coalesce(in_shell & clear_of_holes, F.lit(False))


def inside_edges(px: Column, py: Column, rings: Column) -> Column:
    """``strictly_inside`` from the edges at the point's height: array<struct<ring, edges<struct<a, b>>>>."""
    def test(r):
        step = lambda acc, e: _edge_test(acc, e["a"], e["b"], px, py)
        return F.struct(r["ring"].alias("ring"), F.aggregate(r["edges"], _no_edges(), step).alias("t"))
    tests = F.transform(rings, test)
    in_shell = F.exists(tests, lambda t: (t["ring"] == 0) & (t["t"]["c"] % 2 == 1) & ~t["t"]["on"])
    return in_shell & F.forall(tests, lambda t: (t["ring"] == 0) | ((t["t"]["c"] % 2 == 0) & ~t["t"]["on"]))


POINT_WKT_PATTERN = rf"(?i)^\s*POINT\s*\(\s*{_PT}\s*\)\s*$"


def parse_point_wkt(wkt: Column) -> Column:
    """A ``POINT (x y)`` text (any keyword case) as a point; other text gives null."""
    body = F.regexp_extract(wkt, r"\(([^()]*)\)", 1)
    xy = F.split(strip_ws(body), r"\s+")
    return F.when(wkt.rlike(POINT_WKT_PATTERN), point(F.get(xy, 0), F.get(xy, 1)))


def polygon_to_wkt(shape: Column) -> Column:
    """A polygon column back to ``POLYGON((x y, ...), ...)`` text."""
    def ring_text(r):
        pts = F.transform(r, lambda p: F.concat_ws(" ", p["x"].cast("string"), p["y"].cast("string")))
        return F.concat(F.lit("("), F.array_join(pts, ", "), F.lit(")"))
    return F.concat(F.lit("POLYGON("), F.array_join(F.transform(shape, ring_text), ", "), F.lit(")"))


def shape_to_mercator(shape: Column) -> Column:
    """Reproject every vertex of a polygon from degrees to Web Mercator metres."""
    return F.transform(shape, lambda r: F.transform(r, lambda p: point(mercator_x(p["x"]), mercator_y(p["y"]))))


def shape_to_degrees(shape: Column) -> Column:
    """Reproject every vertex of a polygon from Web Mercator metres to degrees."""
    return F.transform(shape, lambda r: F.transform(r, lambda p: point(mercator_lon(p["x"]), mercator_lat(p["y"]))))


# Coordinate systems of tagged shapes.
SRID_PLANE = 1000004326  # longitude/latitude measured as a flat plane
SRID_SPHERE = 4326        # longitude/latitude on the round earth
SRID_MERCATOR = 3857      # Web Mercator metres
#: Latitude, in degrees, from which Web Mercator is not defined here.
MERCATOR_LIMIT = 85.06


def with_srid(shape: Column, srid: int | None) -> Column:
    """A polygon that carries its coordinate system: ``struct<srid, rings>``. No coordinate moves."""
    return F.struct(F.lit(srid).cast("int").alias("srid"), shape.alias("rings"))


def _refuse(text: str, srid: Column) -> Column:
    return F.raise_error(F.concat(F.lit(text), F.coalesce(srid.cast("string"), F.lit("none"))))


def tagged_to_mercator(tagged: Column) -> Column:
    """A tagged shape in degrees, projected to Web Mercator; its rings are null when a vertex lies
    at or beyond the projection's latitude limit."""
    rings, srid = tagged["rings"], tagged["srid"]
    fits = F.forall(shape_points(rings), lambda p: F.abs(p["y"]) < MERCATOR_LIMIT)
    moved = F.when(srid.isin(SRID_PLANE, SRID_SPHERE), F.when(fits, shape_to_mercator(rings))) \
        .otherwise(_refuse("cannot project from coordinate system ", srid))
    return with_srid(moved, SRID_MERCATOR)


def tagged_area_km2(tagged: Column) -> Column:
    """Area in square kilometres as the shape's coordinate system measures it. A missing or unknown
    system raises an error."""
    rings, srid = tagged["rings"], tagged["srid"]
    return (F.when(srid == SRID_SPHERE, geodesic_area_km2(rings))
            .when(srid == SRID_PLANE, plane_area(rings) * (METRES_PER_DEGREE / 1000) ** 2)
            .when(srid == SRID_MERCATOR, plane_area(rings) / 1e6)
            .otherwise(_refuse("cannot measure in coordinate system ", srid)))


def tagged_area_ratio(a: Column, b: Column) -> Column:
    """Area of ``a`` as a share of ``b``'s. Shapes of different coordinate systems raise an error."""
    same = a["srid"].eqNullSafe(b["srid"])
    return F.when(same, tagged_area_km2(a) / tagged_area_km2(b)) \
        .otherwise(_refuse("shapes differ in coordinate system: ", F.concat_ws(" and ", a["srid"], b["srid"])))
