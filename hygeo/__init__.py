"""Location analytics on food-hygiene inspection records, built on Spark DataFrames.

Sub-packages:

* ``sources``   -- readers for the stored tables, the portal index pages and the XML feeds.
* ``functions`` -- column expressions: lenient parsing, title case, WKT, geodesy, projections.
* ``operators`` -- DataFrame operators: filters, grid joins, DBSCAN, hulls, hexagon bins, ranks.
* ``plans``     -- the end-to-end jobs (search, site scoring, catchments, clusters, ingest).
* ``streaming`` -- Structured Streaming versions of the feed loader and its report.
"""

__all__ = ["session", "schema"]
