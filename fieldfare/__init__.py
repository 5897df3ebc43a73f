"""fieldfare: fare and squad analytics as composable Spark DataFrame operators.

Two workloads share one toolkit:

* fare analytics over a feed of scraped one-way price quotes (lead time,
  calendar, carrier, cabin and seat effects on price), and
* player analytics over season exports of fantasy-football pools (profiles,
  leaders, squad selection under quotas and a budget, per-game projections).

Sub-packages:

* ``sources``   -- declared schemas, readers, de-duplication and normalisation
* ``functions`` -- column-level helpers: bucketing, exact rounding, hashing
* ``operators`` -- reusable DataFrame -> DataFrame operators
* ``plans``     -- the analyses, composed from operators
* ``streaming`` -- Structured Streaming versions of the feed jobs
* ``jobs``      -- end-to-end batch jobs that write tables
* ``queries``   -- one ``(spark, tables_dir)`` entry point per analysis
"""

__version__ = "0.1.0"
