"""tessera: curating messy tabular data with Spark.

The library turns crawled web pages, search-API hits, catalogue records and
lending events into clean, reviewable tables.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster:

* ``functions``  - column expressions (query normalisation, name cleaning,
  token-set similarity, literal parsing, language detection).
* ``operators``  - DataFrame-to-DataFrame building blocks (latest row per key,
  first non-null per group, keyed updates, graph projections, review queues).
* ``sources``    - readers and writers (CSV, HTML extraction, GEXF export,
  append-only decision logs, build-once snapshots).
* ``plans``      - whole jobs of ``(spark, data_dir)`` that read the stored
  tables and return a result DataFrame.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
