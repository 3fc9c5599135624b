"""shopmarts: BI marts for a multi-store online shop, built with Spark DataFrames.

Subpackages: ``sources`` (declared schemas and reads), ``functions`` (column
expressions), ``operators`` (DataFrame operators), ``plans`` (the marts, the
publishing refresh and ready-to-run jobs) and ``streaming`` (keyed upserts
from Structured Streaming). ``python -m shopmarts list`` shows every job.
"""
