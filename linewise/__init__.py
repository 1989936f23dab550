"""linewise: batch and streaming analytics over raw text lines on Apache Spark.

The jobs turn raw text, delimited records and access logs into summary tables:
word frequencies and top-k terms, per-period means with mergeable summaries,
outer joins of entities with their aggregated activity, and access-log
validation, ordering and traffic reports.

Layout:

* ``functions``  column expressions (tokenizing, field picking, number and time parsing)
* ``sources``    readers that turn raw lines into typed tables, and writers
* ``operators``  reusable DataFrame-to-DataFrame steps (aggregates, top-k, ranking, sessions)
* ``plans``      the end-to-end jobs, one function per report
* ``streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
