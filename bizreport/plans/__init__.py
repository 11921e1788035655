"""Reports and jobs, one module per business domain.

Each report is a function from DataFrames and keyword parameters to a
DataFrame; each has a ``*_job(spark, folder)`` companion that reads the raw
tables from ``folder`` and runs it with default parameters.  Jobs that
publish results take a ``TableStore`` (by default under the session's
warehouse folder).
"""

import datetime as _dt

# Default as-of date of the reports: "last year" is 2025, "two years ago" 2024.
AS_OF = _dt.date(2026, 12, 15)
