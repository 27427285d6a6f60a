"""Layered ELT on JSON message feeds, built on Spark DataFrames.

Topic records are landed as JSON Lines by day, flattened into all-string
base tables, checked for missing mandatory values and surplus copies (with
every reject kept in a shared error log), and published as typed tables and
dashboards. Jobs are rerunnable: each replaces exactly the partitions it
owns.

Subpackages:

* ``functions``: column expressions (strict JSON, casts, dates, ids, text);
* ``sources``: record and landing readers, layer tables and their writers;
* ``operators``: flattening, quality checks, triage and summaries;
* ``plans``: feed and target specs, layer jobs, daily runs and reports;
* ``streaming``: record streams, landing and the continuous jobs.
"""

__version__ = "0.1.0"
