import pytest
from pyspark.sql import functions as F

from hygeo.functions.text import lenient_decimal, lenient_int
from hygeo.plans import ingest
from hygeo.sources import feeds, tables

FEED_COLS = "file_id long, url string, fetched_at timestamp, landed_at timestamp, http_status int, xml string"

# A made-up feed document for the tests, shaped like the published feeds.
SAMPLE = """<?xml version="1.0" encoding="utf-8"?>
<FeedDocument><Header><ItemCount>3</ItemCount></Header><Establishments>
  <EstablishmentDetail>
    <FHRSID>1</FHRSID><BusinessName>Fish &amp; Co  </BusinessName>
    <BusinessType>Takeaway/sandwich shop</BusinessType><RatingValue>5</RatingValue>
    <Scores><Hygiene>0</Hygiene><Structural>5</Structural><ConfidenceInManagement>10</ConfidenceInManagement></Scores>
    <Geocode><Longitude>-0.1</Longitude><Latitude>51.5</Latitude></Geocode>
  </EstablishmentDetail>
  <EstablishmentDetail>
    <FHRSID>2</FHRSID><BusinessName>Corner Store</BusinessName><BusinessType>Retailers - other</BusinessType>
    <RatingValue>Exempt</RatingValue><Scores><Hygiene>5</Hygiene></Scores><Geocode/>
  </EstablishmentDetail>
  <EstablishmentDetail>
    <FHRSID> 3 </FHRSID><BusinessName/><BusinessType>Pub/bar/nightclub</BusinessType><RatingValue>+4</RatingValue>
    <Scores><Hygiene>5</Hygiene><Structural></Structural><ConfidenceInManagement>x</ConfidenceInManagement></Scores>
    <Geocode><Longitude>1.5</Longitude><Latitude>51,5</Latitude></Geocode>
  </EstablishmentDetail>
</Establishments></FeedDocument>"""


def _files(spark, rows):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(i, u, t, t, s, x) for i, u, s, x in rows], FEED_COLS)


def test_lenient_numbers(spark):
    vals = ["5", " 5 ", "+5", "05", "Exempt", "", "4.5", "5.0", None, "99999999"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(lenient_int(F.col("t"), "smallint")).collect()]
    assert got == [5, 5, 5, 5, None, None, None, None, None, None]
    dec = [r[0] for r in spark.createDataFrame([(v,) for v in ["51.5", " -0.1 ", "51,5", "", ".5", "1e3"]], "t string")
           .select(lenient_decimal(F.col("t"))).collect()]
    assert dec == [51.5, -0.1, None, None, 0.5, None]


def test_scan_and_flatten_sample(spark):
    files = _files(spark, [(1, "u1", 200, SAMPLE)])
    scanned = feeds.scan_records(feeds.usable_files(files))
    rows = {r.pos: r for r in scanned.collect()}
    assert rows[1].business_name == "Fish & Co  " and rows[3].business_name == ""
    assert rows[2].longitude_text is None and rows[3].structural_text == ""
    flat = {r.pos: r for r in feeds.flatten_records(scanned).collect()}
    assert (flat[1].id, flat[1].rating_value, flat[1].longitude, flat[1].pt.y) == (1, 5, -0.1, 51.5)
    assert (flat[1].score_hygiene, flat[1].score_structural, flat[1].score_management) == (0, 5, 10)
    assert flat[2].rating_value is None and flat[2].pt is None and flat[2].score_hygiene is None
    assert flat[3].id == 3 and flat[3].rating_value == 4
    assert flat[3].latitude is None and flat[3].longitude is None
    assert (flat[3].score_hygiene, flat[3].score_structural, flat[3].score_management) == (5, None, None)


def test_parse_errors_and_latest(spark):
    truncated = SAMPLE[: SAMPLE.index("<FHRSID>2")]
    empty = '<?xml version="1.0"?><FeedDocument><Establishments></Establishments></FeedDocument>'
    files = _files(spark, [(1, "u1", 200, SAMPLE), (1, "u1", 200, SAMPLE), (2, "u1", 200, truncated),
                           (3, "u2", 404, "<html><body>Not Found</body></html>"), (4, "u2", 200, None),
                           (5, "u3", 200, empty), (6, "u3", 200, SAMPLE + " trailing <x>")])
    errs = {r.file_id: r.reason for r in feeds.parse_errors(files).collect()}
    assert errs == {2: "malformed", 3: "http_status", 4: "no_body", 6: "malformed"}
    latest = {r.url: (r.file_id, r.n_records) for r in feeds.latest_fetch(feeds.usable_files(files)).collect()}
    assert latest == {"u1": (1, 3), "u3": (5, 0)}


def test_few_tasks_read_documents_and_all_parse_them(spark, tmp_path):
    """A reader unpacks all documents of a Parquet page, so few may run at once; parsing is spread."""
    written = _files(spark, [(i, f"u{i % 5}", 200, SAMPLE) for i in range(40)])
    for part in range(12):
        written.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed_files.parquet")
    stored = tables.feed_files(spark, str(tmp_path))
    readers = max(1, spark.sparkContext.defaultParallelism // tables.CORES_PER_FEED_READER)
    assert stored.rdd.getNumPartitions() <= readers
    usable = feeds.usable_files(stored)
    assert "Coalesce" in usable._jdf.queryExecution().executedPlan().toString()
    assert usable.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert usable.count() == 40 and usable.agg(F.sum("n_records")).first()[0] == 120


def test_documents_are_never_sorted(spark):
    """Copies of a file go once it is parsed: sorting documents takes many times the room of their records."""
    usable = feeds.usable_files(_files(spark, [(1, "u1", 200, SAMPLE), (1, "u1", 200, SAMPLE), (2, "u2", 200, SAMPLE)]))
    plan = usable._jdf.queryExecution().optimizedPlan().toString()
    assert "first(records" in plan and "first(xml" not in plan
    assert sorted((r.file_id, r.n_records) for r in usable.collect()) == [(1, 3), (2, 3)]


def test_large_documents_are_divided_between_records(spark, monkeypatch):
    """Parts of a made-up document together give what the whole document gives."""
    record = SAMPLE[SAMPLE.index("  <EstablishmentDetail>"):SAMPLE.index("  <EstablishmentDetail>\n    <FHRSID>2")]
    many = SAMPLE.replace(record, "".join(record.replace("<FHRSID>1<", f"<FHRSID>{i}<") for i in range(10, 60)))
    odd = many.replace("<FHRSID>30<", f"<!-- {record * 9} --><FHRSID>30<").replace("<FHRSID>40<", f"<X><![CDATA[{record}{record}]]></X><FHRSID>40<")
    elsewhere = many.replace("<Establishments>", "<Y><Establishments>").replace("</Establishments>", "</Establishments></Y>")
    rows = [(1, "u", 200, many), (2, "u", 200, odd), (3, "u", 200, elsewhere), (4, "u", 200, many[:-300]), (5, "u", 200, many + "<x>"),
            (6, "u", 200, many.replace("<FHRSID>20<", "<FHRSID>20</x><")), (7, "u", 200, "<!DOCTYPE FeedDocument>" + many[many.index("<Feed"):]),
            (1, "u", 200, many)]

    def outcome():
        files = _files(spark, rows)
        return (sorted(map(str, feeds.scan_records(feeds.usable_files(files)).collect())), sorted(map(str, feeds.parse_errors(files).collect())),
                {(r.file_id, r.n_records) for r in feeds.usable_files(files).collect()})

    whole = outcome()
    assert whole[2] == {(1, 52), (2, 52), (3, 0), (7, 52)} and len(whole[1]) == 3
    monkeypatch.setattr(feeds, "PART_BYTES", 2000)
    assert feeds.divided_files(_files(spark, rows[:1])).count() > 5
    assert outcome() == whole


def test_validation_reasons(spark):
    long_name = "n" * 181
    rows = [(1, 1, None, "a", "t", 1.0, 1.0), (1, 2, 7, "a", "t", 1.0, 1.0), (1, 3, 7, "b", "t", 1.0, 1.0),
            (1, 4, 8, long_name, "t", 1.0, 1.0), (1, 5, 9, "a", "t", 91.0, 1.0), (1, 6, 10, "a", "t", 1.0, 181.0),
            (2, 1, 7, "a", "t", None, None), (1, 7, 11, "n" * 180, None, None, None)]
    df = spark.createDataFrame(rows, "file_id long, pos int, id long, business_name string, business_type string, "
                                     "latitude double, longitude double")
    got = {(r.file_id, r.pos): r.reason for r in ingest.rejected_records(df).collect()}
    assert got == {(1, 1): "null_id", (1, 3): "duplicate_id", (1, 4): "name_too_long",
                   (1, 5): "bad_latitude", (1, 6): "bad_longitude"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_jobs_run_on_tables(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    scan = ingest.feed_record_scan_job(spark, base)
    assert scan.select("file_id", "pos").distinct().count() == scan.count()
    latest = ingest.feed_latest_fetch_job(spark, base).collect()
    assert len({r.url for r in latest}) == len(latest)
    audit = ingest.raw_value_audit_job(spark, base).collect()
    assert all(0 < r.n_bad <= r.n_records for r in audit)


def test_rating_drift_brute_force(spark, sf001):
    from hygeo.sources import tables
    ff = tables.feed_files(spark, sf001)
    got = {r.url: r for r in ingest.source_rating_drift(ff).collect()}
    usable = {r.file_id: r for r in feeds.usable_files(ff).select("file_id", "url", "fetched_at").collect()}
    by_url = {}
    for r in usable.values():
        by_url.setdefault(r.url, []).append(r)
    valid = ingest.validate_records(feeds.flatten_records(feeds.scan_records(feeds.usable_files(ff)))) \
        .filter("reason IS NULL").select("file_id", "id", "rating_value").collect()
    recs = {}
    for r in valid:
        recs.setdefault(r.file_id, {})[r.id] = r.rating_value
    want = {}
    for url, fs in by_url.items():
        if len(fs) < 2:
            continue
        fs.sort(key=lambda r: (r.fetched_at, r.file_id), reverse=True)
        new, old = recs.get(fs[0].file_id, {}), recs.get(fs[1].file_id, {})
        common = new.keys() & old.keys()
        gt = lambda a, b: a is not None and b is not None and a > b
        want[url] = (fs[0].file_id, fs[1].file_id, len(common), sum(gt(new[i], old[i]) for i in common),
                     sum(gt(old[i], new[i]) for i in common), sum(new[i] == old[i] for i in common),
                     len(new.keys() - old.keys()), len(old.keys() - new.keys()))
    assert {u: tuple(r)[1:] for u, r in got.items()} == want and want


def test_text_around_the_root_element(spark):
    """Made-up documents: what may and may not stand before and after the root."""
    empty = "<F><Establishments></Establishments></F>"
    good = [empty + "<!-- end -->", empty + "<!-- </F> -->", empty + " <!-- a --> <?b </F>?><!-- </F> -->\n", empty.replace("</F>", "</F >"), "<?xml version='1.0'?><?style a?>" + empty,
            "<!DOCTYPE F>" + empty, empty + " " * 5000, "<F/>", SAMPLE + "\n<?end?>\n"]
    long, name = f"<!--{' F>' * 2000}-->", "F" * 3000
    good += [long + empty, empty + long, long + empty + long, f"<{name}></{name}>", f"<{name}/>"]
    bad = [empty + "<x/>", empty + "x", "x" + empty, "<F><Establishments></F>", "", long + empty + "x" + long,
           f"<{name}></{name[1:]}>"]
    files = _files(spark, [(i, "u", 200, x) for i, x in enumerate(good + bad)])
    wrong = {r.file_id for r in feeds.parse_errors(files).collect()}
    assert wrong == set(range(len(good), len(good + bad)))
