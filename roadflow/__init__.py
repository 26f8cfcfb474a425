"""roadflow: road-detector count analytics on Spark.

Daily count files (one wide row of 96 quarter-hour readings per site, detector
and day) are loaded into a date-partitioned raw store, reshaped into a
quarter-hour fact table with region, site, time and detector dimensions, and
aggregated into dashboard marts.  Every transform is a function from
DataFrames to a DataFrame built from Spark's own expressions, so Catalyst plans
the work and it scales with the cluster.

Subpackages:

- ``functions``: column expressions (date parsing, slot labels, clamps, keys).
- ``sources``: readers for the delivered tables, CSV files and streams.
- ``operators``: loading rules, star schema, marts, audits and analyses.
- ``plans``: stored layers and the runs that build and refresh them.
- ``streaming``: Structured Streaming jobs over live readings and new files.
"""

__version__ = "0.1.0"
