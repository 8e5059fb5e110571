"""DataFrame operators: filters, grid joins, aggregates, ranks, DBSCAN, hulls and hexagons."""
