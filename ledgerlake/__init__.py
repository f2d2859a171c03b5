"""ledgerlake: business-data pipelines on Spark SQL and Spark ML.

Every capability is a ``DataFrame -> DataFrame`` function (``ledgerlake.plans``)
built from Spark's own operators, plus small job functions ``run_*(spark,
tables_dir)`` that read the stored tables from a folder and run one pipeline
end to end.

Packages:

- ``sources``   readers with declared schemas: Parquet tables, workbook folders,
                partitioned JDBC ranges.
- ``sinks``     CSV exports (header, byte-order mark, legacy encodings), dated
                reports, typed catalog tables.
- ``functions`` column expressions: tax-ID canonicalisation, calendar features,
                HTML record extraction.
- ``operators`` reusable relational steps: latest row per key, size-checked
                broadcast, pivots, profiling statistics, outlier trimming.
- ``plans``     the pipelines: discounts, inventory, kits, registry, demand,
                listings and ERP table maintenance.
- ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]
