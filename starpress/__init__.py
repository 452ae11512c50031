"""starpress: a Spark-native dimensional warehouse for newsroom workflow and readership.

The package turns a newsroom's source extract (staff, articles, editorial workflow
log, read log, change feeds) into a star schema of seven dimensions and two facts,
and answers workflow, readership and security-compliance questions from it.

Layout:

* ``sources``   - declared source schemas, typed readers and table sinks.
* ``functions`` - column expressions (text keys, time arithmetic, labels, calendar).
* ``operators`` - generic DataFrame operators: surrogate keys, unknown members,
  key lookups, skew-safe joins, slowly changing dimension merges, integrity checks.
* ``plans``     - the newsroom warehouse composed from the operators: dimensions,
  facts, reports, audits, history and full refresh.
* ``streaming`` - Structured Streaming and incremental loads of the facts.
"""

__all__ = ["session"]
