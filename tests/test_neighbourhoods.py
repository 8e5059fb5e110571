"""Surroundings of businesses against plain Python versions."""

import collections
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hygeo.operators.proximity import groups_within, nearest_join
from hygeo.plans import hexsites, neighbourhoods as near
from hygeo.plans.ingest import refresh
from hygeo.schema import ESTABLISHMENTS, SPHERE_RADIUS_M
from hygeo.sources import feeds, tables


def metres(lon1, lat1, lon2, lat2):
    a, b, c, d = (np.radians(np.asarray(x, dtype=float)) for x in (lon1, lat1, lon2, lat2))
    return 2 * SPHERE_RADIUS_M * np.arcsin(np.sqrt(np.sin((d - b) / 2) ** 2 + np.cos(b) * np.cos(d) * np.sin((c - a) / 2) ** 2))


def test_nearest_target_at_any_distance(spark):
    """Sites in a town, far out at sea, at a pole and across longitude 180 find what all distances find."""
    rng = np.random.default_rng(1)
    town = [(i, 0.1 * x, 51 + 0.1 * y) for i, (x, y) in enumerate(rng.normal(size=(400, 2)).tolist())]
    targets = town + [(900, 179.99, 10.0), (901, -60.0, -89.0), (902, 179.99, 10.0)]
    sites = [(i, 0.1 * x, 51 + 0.1 * y) for i, (x, y) in enumerate(rng.normal(size=(100, 2)).tolist())]
    sites += [(200, -12.0, 48.0), (201, -179.99, 10.1), (202, 100.0, -90.0), (203, town[7][1], town[7][2]), (204, -70.0, 40.0)]
    frame = lambda rows: spark.createDataFrame(rows, "id long, lon double, lat double")
    got = {r.id: (r.nearest_id, r.distance_m) for r in nearest_join(frame(sites), frame(targets)).collect()}
    assert len(got) == len(sites)
    at = np.array(targets)
    for i, lon, lat in sites:
        away = metres(lon, lat, at[:, 1], at[:, 2])
        assert got[i][1] == pytest.approx(away.min(), rel=1e-9, abs=1e-6)
        assert got[i][0] == int(at[away <= away.min() + 1e-6, 0].min())
    assert {r.nearest_id for r in nearest_join(frame(sites), frame(targets).limit(0)).collect()} == {None}


def test_site_store_gap(spark, sf0001):
    est, vps, models = tables.establishments(spark, sf0001), tables.viewports(spark, sf0001), tables.score_models(spark, sf0001)
    rows = near.site_store_gap(est, vps, models).collect()
    sites = {r.id: r for r in hexsites.hex_site_scores(est, vps, models, viewport="whole_region", radius=150).collect()}
    assert rows and {(r.id, r.site_score) for r in rows} == {(i, s.site_score) for i, s in sites.items()}
    stores = np.array([(r.id, r.pt.x, r.pt.y) for r in est.filter("pt is not null and business_name ilike 'pret %'").collect()])
    for r in rows:
        corners = sites[r.id].shape[0][:6]
        centre = sum(p.x for p in corners) / 6, sum(p.y for p in corners) / 6
        assert r.distance_m == pytest.approx(metres(*centre, stores[:, 1], stores[:, 2]).min(), abs=0.1)


def groups(rows, radius):
    """Connected groups of (id, lon, lat, key) by all pairs."""
    root = {r[0]: r[0] for r in rows}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[3] == b[3] and root[a[0]] != root[b[0]] and metres(*a[1:3], *b[1:3]) <= radius:
                low, high = sorted((root[a[0]], root[b[0]]))
                root = {k: low if v == high else v for k, v in root.items()}
    sizes = collections.Counter(root.values())
    return {(i, g, sizes[g]) for i, g in root.items() if sizes[g] > 1}


def test_groups_within_equal_all_pairs(spark):
    """Chains of shops, one key that holds most rows, and points around longitude 180 and a pole."""
    rng = np.random.default_rng(2)
    rows = [(i, float(1 + 0.004 * x), float(52 + 0.003 * y), "ab"[i % 5 == 0]) for i, (x, y) in enumerate(rng.random((400, 2)))]
    rows += [(500, 179.9999, 0.0, "c"), (501, -179.9999, 0.0, "c"), (502, 10.0, 89.9999, "c"), (503, -170.0, 89.9999, "c"), (504, 1.0, 52.0, "c")]
    got = groups_within(spark.createDataFrame(rows, "id long, lon double, lat double, key string"), 30.0, ["key"])
    assert {tuple(r) for r in got.collect()} == groups(rows, 30.0)


def test_duplicate_businesses(spark, sf0001):
    est = tables.establishments(spark, sf0001)
    shop = est.filter("pt is not null and length(trim(business_name)) > 3").orderBy("id").limit(40)
    moved = shop.withColumn("id", F.col("id") + 10**12).withColumn("business_name", F.concat(F.lit("  "), F.upper("business_name"))) \
        .withColumn("pt", F.struct((F.col("pt.x") + 0.0004).alias("x"), F.col("pt.y").alias("y")))
    both = est.unionByName(moved)
    rows = [(r.id, r.pt.x, r.pt.y, " ".join(r.business_name.lower().split())) for r in both.collect() if r.pt and r.business_name]
    by_name = collections.defaultdict(list)
    for r in rows:
        by_name[r[3]].append(r)
    want = set().union(*(groups(v, 50.0) for k, v in by_name.items() if k))
    assert len(want) >= 80 and {tuple(r) for r in near.duplicate_businesses(both).collect()} == want


def test_chain_neighbours(spark):
    """Made-up chains, some at the same spot, one with too few shops and one on both sides of longitude 180."""
    rng = np.random.default_rng(9)
    names = ["Pret Deli", "PRET BAR", "Café  Uno ", "café uno", "Bun", "bun", "Rare", " ", None]
    rows = [(names[int(k)], float(1 + 0.02 * x), float(52 + 0.02 * y)) for k, x, y in zip(rng.integers(0, 6, 300), *rng.random((2, 300)).round(2))]
    rows += [("Rare", 1.0, 52.0)] * 4 + [(" ", 1.0, 52.0)] * 6 + [(None, 1.0, 52.0)] * 6
    rows += [("East", 179.9999, 0.0)] * 5 + [("West", -179.9999, 0.0)] * 6 + [("Bun", None, None)] * 3
    est = spark.createDataFrame(rows, "business_name string, x double, y double").withColumn("pt", F.when(F.col("x").isNotNull(), F.struct("x", "y")))
    shops = collections.defaultdict(list)
    for name, x, y in rows:
        if name and name.strip() and x is not None:
            shops["pret " if name.lower().startswith("pret ") else " ".join(name.lower().split())].append((x, y))
    shops = {k: np.array(v) for k, v in shops.items() if len(v) >= 5}
    want = {}
    for a in shops:
        for b in shops:
            if a < b:
                close = metres(*shops[a].T[:, :, None], *shops[b].T[:, None, :]) <= 150
                if close.any():
                    n, m = close.any(axis=1).sum(), close.any(axis=0).sum()
                    want[a, b] = (len(shops[a]), len(shops[b]), n, m, min(n / len(shops[a]), m / len(shops[b])))
    got = {(r.chain_a, r.chain_b): tuple(r)[2:] for r in near.chain_neighbours(est).collect()}
    assert got == want and ("east", "west") in want and len(want) == 4


def test_chain_neighbours_shuffles_counts_not_pairs(spark, sf0001, monkeypatch, capsys):
    keep = near.checkpoint
    monkeypatch.setattr(near, "checkpoint", lambda df: (df.explain(), keep(df))[1])
    near.chain_neighbours(tables.establishments(spark, sf0001)).explain()
    shuffled = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not [line for line in shuffled if "other#" in line and "lon#" in line]


def test_low_rating_excess(spark, sf0001):
    est, vps = tables.establishments(spark, sf0001), tables.viewports(spark, sf0001)
    crowded = est.unionByName(est).unionByName(est)  # three times as many, so that some cells are busy
    points = hexsites.snapped_cells(crowded, vps, "whole_region", 150).collect()
    cells = collections.defaultdict(list)
    for p in points:
        cells[p.cx, p.cy, p.cell_id].append(p.rating_value)
    width = points[0].w
    rated = [p.rating_value for p in points if p.rating_value is not None]
    share = sum(r <= 3 for r in rated) / len(rated)
    centres = np.array([(x, y) for x, y, _ in cells])
    values = list(cells.values())
    want = {}
    for (x, y, cell), mine in cells.items():
        if len(mine) > 5:
            # The six neighbours are those whose centres are one width away.
            close = np.flatnonzero(np.hypot(centres[:, 0] - x, centres[:, 1] - y) < 1.1 * width)
            around = [v for i in close for v in values[i] if v is not None]
            low = sum(v <= 3 for v in around)
            deviation = math.sqrt(len(around) * share * (1 - share))
            want[cell] = (len(around), low, (low - len(around) * share) / deviation if deviation else None)
    got = {r.cell_id: (r.n_rated, r.n_low, r.z) for r in near.low_rating_excess(crowded, vps).collect()}
    assert want and got == {k: (*v[:2], pytest.approx(v[2])) for k, v in want.items()}


def test_low_rating_risk(spark, sf001):
    est = tables.establishments(spark, sf001)
    rows = near.low_rating_risk(est).join(est, "id").select("id", "rated", "risk", "rating_value").collect()
    assert len(rows) == est.count() and all(0 <= r.risk <= 1 for r in rows)
    low = np.array([r.rating_value <= 3 for r in rows if r.rated])
    risk = np.array([r.risk for r in rows if r.rated])
    assert ((risk - low) ** 2).mean() <= 0.9 * low.mean() * (1 - low.mean())
    before = {r.id: r.risk for r in rows}
    one = max(r.id for r in rows if r.rated and r.rating_value == 5)
    changed = est.withColumn("rating_value", F.when(F.col("id") == one, F.lit(0)).otherwise(F.col("rating_value")).cast("short")).repartition(5)
    after = {r.id: r.risk for r in near.low_rating_risk(changed).collect()}
    assert after[one] == before[one] and after != before


def test_feed_files_from_a_folder(spark, tmp_path):
    """Made-up feeds: a missing and a broken latest file give way to older ones, unnamed files are ignored."""
    record = "<EstablishmentDetail><FHRSID>{}</FHRSID><BusinessName>{}</BusinessName></EstablishmentDetail>"
    feed = lambda i, name: f"<F><Establishments>\n{record.format(i, name)}\n</Establishments></F>"
    files = {"a old.xml": feed(1, "Café"), "b+new é.xml": feed(2, "B"), "b broken.xml": feed(3, "C")[:-9], "stray.xml": feed(4, "D")}
    folder = tmp_path / "feeds"
    os.mkdir(folder)
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8")
    manifest = spark.createDataFrame([("a old.xml", 1, "a", 1), ("a gone.xml", 2, "a", 2), ("b+new é.xml", 3, "b", 1), ("b broken.xml", 4, "b", 2)],
                                     "file_name string, file_id long, url string, day int").withColumn("fetched_at", F.timestamp_seconds("day"))
    found = feeds.files_in_folder(spark, str(folder), manifest)
    assert {r.file_id: r.xml for r in found.collect()} == {1: files["a old.xml"], 3: files["b+new é.xml"], 4: files["b broken.xml"]}
    stored = spark.createDataFrame([], ESTABLISHMENTS)
    loaded = refresh(stored, found, None, derive_points=True)
    assert {(r.id, r.business_name, r.url) for r in loaded.collect()} == {(1, "Café", "a"), (2, "B", "b")}
