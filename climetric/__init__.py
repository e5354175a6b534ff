"""climetric: a climate-data warehouse and its analyses, built on Spark.

The package turns four raw feeds (daily city temperature lines, energy JSON
documents with their change feed, climate-policy CSV records and a relational
disaster schema) into clean warehouse tables, and answers questions across
them with DataFrame plans that Catalyst can optimise and that partition by
their natural keys.

Sub-packages:

* ``functions``  – column expressions (region vocabularies, strict parsers,
  NULL-aware row maths, JSON document accessors).
* ``sources``    – readers and writers at the edges (landing tables, text,
  CSV, JDBC, document envelopes, the warehouse catalog).
* ``operators``  – DataFrame-to-DataFrame building blocks (cleaning rules,
  upserts, year-offset joins).
* ``plans``      – the analyses, reports and end-to-end loading jobs.
* ``streaming``  – Structured Streaming versions of the incremental feeds.
"""

__version__ = "0.1.0"
