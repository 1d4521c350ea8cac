"""loghours: work-hour logs of a test floor, cleaned, shared out and reported on Spark.

Workbooks land as two raw logs (machine hours and engineering hours). The library
cleans them, shares each entry's hours equally across the machines, temperatures,
engineers and requestors it names, assigns the hours to teams by requestor, and
produces reports, KPIs against a capacity target, data-quality views and streaming
jobs, all as DataFrame operations that Catalyst plans and the cluster runs.
"""

__version__ = "0.1.0"
