"""Histories, departures and quarantine against plain Python over the same rows."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import groupby

import pytest

from hygeo.plans import history, ingest, viewport_jobs
from hygeo.sources import feeds, tables


def test_rating_history_equals_plain_python(spark, sf001):
    files = tables.feed_files(spark, sf001)
    usable = ingest.parsed_usable(files)
    order = defaultdict(list)
    for r in sorted(usable.select("url", "fetched_at", "file_id").collect(), key=lambda r: (r.fetched_at, r.file_id)):
        order[r.url].append((r.file_id, r.fetched_at))
    records = ingest.validate_records(feeds.flatten_records(feeds.scan_records(usable))).filter("reason is null")
    ratings = defaultdict(dict)
    for r in records.select("url", "id", "file_id", "rating_value").collect():
        ratings[r.url, r.id][r.file_id] = r.rating_value
    want = set()
    for (url, business), held in ratings.items():
        fetches = order[url]
        at = 0
        for rating, run in groupby(fetches, key=lambda f: held.get(f[0], "absent")):
            run = list(run)
            at += len(run)
            if rating != "absent":
                want.add((url, business, run[0][0], run[0][1], fetches[at][1] if at < len(fetches) else None, rating, len(run)))
    got = history.rating_history(files).select(
        "url", "id", "first_file_id", "valid_from", "valid_to", "rating_value", "n_fetches").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_area_by_coordinate_system(spark, sf001):
    named = {r.viewport_id: r.name for r in tables.viewports(spark, sf001).collect()}
    got = {(named[r.viewport_id], r.srid): r.area_km2 for r in viewport_jobs.viewport_area_by_srid_job(spark, sf001).collect()}
    want = {1000004326: 8036.82, 4326: 5000.27, 3857: 12946.56}
    assert {srid: got["metro", srid] for srid in want} == pytest.approx(want, abs=0.01)
