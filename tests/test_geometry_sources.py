import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hygeo.functions.geometry import (SRID_PLANE, SRID_SPHERE, parse_point_wkt, parse_polygon_wkt, polygon_to_wkt,
                                      shape_to_degrees, shape_to_mercator, tagged_area_km2, tagged_area_ratio,
                                      with_srid)
from hygeo.sources import feeds
from tests.test_feeds import SAMPLE, _files


def test_point_wkt_and_round_trips(spark):
    df = spark.createDataFrame([("POINT (-0.1 51.5)",), ("point(1 2)",), ("POINT (1)",), ("POLYGON((0 0))",)], "w string")
    got = [r[0] for r in df.select(parse_point_wkt(F.col("w"))).collect()]
    assert got[0].x == -0.1 and got[0].y == 51.5 and got[1].x == 1.0 and got[2] is None and got[3] is None
    poly = spark.createDataFrame([("POLYGON((0 0, 1 0, 1 1, 0 0), (0.2 0.1, 0.3 0.1, 0.3 0.2, 0.2 0.1))",)], "w string")
    shape = parse_polygon_wkt(F.col("w"))["shape"]
    back = poly.select(parse_polygon_wkt(polygon_to_wkt(shape))["shape"].alias("b"), shape.alias("a")).first()
    assert back.a == back.b
    trip = poly.select(shape.alias("a"), shape_to_degrees(shape_to_mercator(shape)).alias("b")).first()
    for ra, rb in zip(trip.a, trip.b):
        for pa, pb in zip(ra, rb):
            assert pa.x == pytest.approx(pb.x, abs=1e-9) and pa.y == pytest.approx(pb.y, abs=1e-9)
    tagged = with_srid(shape, SRID_SPHERE)
    assert poly.select(tagged.alias("s")).first().s.rings == trip.a
    assert poly.select(tagged_area_ratio(tagged, tagged)).first()[0] == pytest.approx(1)
    for refused in (tagged_area_km2(with_srid(shape, None)), tagged_area_km2(with_srid(shape, 27700)),
                    tagged_area_ratio(tagged, with_srid(shape, SRID_PLANE))):
        with pytest.raises(Exception, match="coordinate system"):
            poly.select(refused).collect()


def test_landed_files_match_table_scan(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    path = os.path.join(folder, "a.xml")
    with open(path, "w", encoding="utf-8") as f:
        f.write(SAMPLE)
    manifest = spark.createDataFrame([(f"file:{path}", "u1")], "file_path string, url string")
    got = feeds.read_feed_documents(spark, folder, manifest).drop("file_path").collect()
    want = feeds.scan_records(feeds.usable_files(_files(spark, [(1, "u1", 200, SAMPLE)]))) \
        .drop("file_id", "fetched_at", "pos").collect()
    key = lambda r: r["fhrsid"]
    assert sorted([r.asDict() for r in got], key=key) == sorted([r.asDict() for r in want], key=key)


def test_polygon_of_many_points(spark):
    n = 20_000
    ring = ", ".join(f"{i / n:.6f} {(i * i % n) / n:.6f}" for i in range(n)) + ", 0.000000 0.000000"
    got = spark.createDataFrame([(f"POLYGON (({ring}))",), (f"POLYGON (({ring}, x 1))",)], "wkt string")
    parsed = [r.p for r in got.select(parse_polygon_wkt(F.col("wkt")).alias("p")).collect()]
    assert (parsed[0].valid, parsed[0].n_points, parsed[1].valid) == (True, n + 1, False)
