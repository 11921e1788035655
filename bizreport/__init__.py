"""Relational business reporting on Spark.

The package turns raw billing, consulting and library tables (plus stand-in
rentals, payroll and card tables) into parameterised reports and maintenance
jobs: joins, band lookups, conditional aggregates, top-row selection, exact
decimal arithmetic and locale-aware number formatting, together with jobs that
store, reload, update, cluster, profile and publish the results as tables and
views.  Everything is DataFrame code that Catalyst optimises.

Sub-packages:

* ``functions`` -- Column builders for text, numbers and dates.
* ``operators`` -- relational building blocks (guarded lookups, band joins,
  top row per group, gap-free numbering, column profiles).
* ``sources``   -- declared schemas, typed readers and the table store
  (replace, truncate-reload, versions, views, aliases, clustered layout).
* ``plans``     -- the reports and jobs, one module per business domain.
"""

__all__ = ["functions", "operators", "sources", "plans"]
