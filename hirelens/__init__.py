"""hirelens: vehicle-hire KPI jobs written as Spark DataFrame plans.

The library reads rental transactions, the vehicle registry, branch locations
and renters, sets aside incomplete rows, and computes revenue, usage and
spending KPIs by pickup location, vehicle type and renter.  Results are
published as dated Parquet snapshots that can be registered in the Spark
catalog and queried with SQL, kept current from a stream of rentals, or
merged batch by batch.

Sub-packages:

* ``functions`` – column expressions (presence tests, time parsing, money).
* ``sources``   – reading the four input tables and checking their columns.
* ``operators`` – DataFrame -> DataFrame steps: validity split, enrichment
  joins, KPI aggregates, rankings, audits, incremental merge state.
* ``sinks``     – reject CSV sets, partitioned Parquet, snapshots, catalog.
* ``plans``     – the fleet and customer jobs, the daily run and reports.
* ``streaming`` – Structured Streaming versions of the KPIs.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
