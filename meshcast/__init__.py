"""meshcast: a Spark-native pipeline for gridded daily temperature forecasts.

The package ingests GeoJSON forecast files into a star schema (dates,
points, temperature), consolidates archived copies of that schema into a
date-partitioned lake, and offers reports over manifests, landed files and
archives.  Everything is expressed with the DataFrame and Structured
Streaming APIs so that Catalyst plans the work and it scales out.

Layout:
    functions/  column expressions (name parsing, value and date rules, WKT)
    sources/    readers and writers (tables, GeoJSON, JSON records, lake)
    operators/  DataFrame-to-DataFrame building blocks
    plans/      end-to-end jobs and reports taking ``(spark, data_dir)``
    streaming/  Structured Streaming versions of the ingest and monitors
"""

__version__ = "0.1.0"
