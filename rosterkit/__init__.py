"""rosterkit: Spark jobs that turn delivered provider-roster files into clean,
deduplicated, merged and published tables.

The package is organised by what a piece of code works on:

* ``functions``  - column expressions (dates, identifiers, addresses, text, cipher)
* ``sources``    - scans: Parquet, delimited text, raw lines, header-drifting roster
  files, lineage, incremental and restart-safe ingest
* ``sinks``      - writers: replace, append by partition, compact, export, versioned
  tables, catalog, JDBC
* ``operators``  - DataFrame -> DataFrame building blocks (numbering and dedup, joins,
  merges, comparisons, profiles, addresses, entities, enrichment, graphs, similarity,
  sketches)
* ``plans``      - named jobs over a folder of tables, one function per job
* ``streaming``  - Structured Streaming versions of the ingest, dedup and count jobs

Every operator builds a plan from Spark's own expressions; Python only assembles
the plan, except for Unicode name folding (an Arrow-batched pandas UDF).
"""

__version__ = "0.1.0"
