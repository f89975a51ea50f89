"""plinth: building-footprint analytics on stock Apache Spark.

The package reads a global building layer (GeoParquet with WKB geometry),
cuts cities out of it, enriches every footprint with its centroid and
hexagonal grid cells, and answers spatial questions (counts per region,
heat-proxy rankings, zone joins, grid reports) with DataFrame and SQL
plans.  Geometry math runs as Spark SQL expressions; only WKB decoding
and encoding run in Python, as Arrow-batched UDFs.

Layout:
    functions/  column-level building blocks (WKB codec, geometry, grid, SQL text rules)
    sources/    table schemas, readers and writers (GeoParquet, storage helpers)
    operators/  DataFrame -> DataFrame operators (cuts, enrichment, joins, dedupe, ...)
    plans/      named jobs over the input tables: reports, city builds, audits
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
