"""Reports on feeds and clusters against plain Python versions."""

from collections import defaultdict

from hygeo.plans import ingest
from hygeo.sources import feeds, tables


def _loaded(spark, base):
    """(listed urls, file loaded per listed url, usable urls), worked out in plain Python."""
    listed = {r.href for r in ingest.feed_link_extract_job(spark, base).collect()}
    latest = {}
    for r in feeds.usable_files(tables.feed_files(spark, base)).select("url", "fetched_at", "file_id").collect():
        latest[r.url] = max(latest.get(r.url, (r.fetched_at, r.file_id)), (r.fetched_at, r.file_id))
    return listed, {file for url, (_, file) in latest.items() if url in listed}, set(latest)


def test_id_conflicts_between_sources(spark, sf001):
    _, files, _ = _loaded(spark, sf001)
    urls = defaultdict(set)
    for r in ingest.feed_record_flatten_job(spark, sf001).select("file_id", "id", "url").collect():
        if r.file_id in files and r.id is not None:
            urls[r.id].add(r.url)
    want = {(i, len(u), tuple(sorted(u))) for i, u in urls.items() if len(u) > 1}
    got = {(r.id, r.n_urls, tuple(r.urls)) for r in ingest.cross_source_id_conflicts_job(spark, sf001).collect()}
    assert got == want and want


def test_source_inventory(spark, sf001):
    listed, _, usable = _loaded(spark, sf001)
    fetches, stored = defaultdict(set), defaultdict(int)
    for r in tables.feed_files(spark, sf001).select("url", "file_id").collect():
        fetches[r.url].add(r.file_id)
    for r in tables.establishments(spark, sf001).filter("url is not null").select("url").collect():
        stored[r.url] += 1
    want = {(u, u in listed, len(fetches.get(u, ())), u in usable, stored.get(u, 0))
            for u in listed | fetches.keys() | stored.keys()}
    assert {tuple(r) for r in ingest.source_inventory_audit_job(spark, sf001).collect()} == want


def test_changes_of_a_refresh(spark, sf001):
    before = {r.id: tuple(r) for r in tables.establishments(spark, sf001).collect()}
    after = {r.id: tuple(r) for r in ingest.feed_ingest_rows(spark, sf001).collect()}
    want = {(i, after.get(i, before.get(i))[9],
             "insert" if i not in before else "delete" if i not in after else "update")
            for i in before.keys() | after.keys() if before.get(i) != after.get(i)}
    got = [tuple(r) for r in ingest.feed_change_capture_job(spark, sf001).collect()]
    assert set(got) == want and len(got) == len(want) and {c for _, _, c in want} == {"insert", "delete", "update"}
