"""The reports and pipelines, each a function from DataFrames to a DataFrame.

- ``delays``: the three delay steps, the flagship airport performance, rankings, lookups
- ``refresh``: the stored refresh in SQL, staged, single-step, chained and wide forms
- ``flight_reports``: operations reports on operated and scheduled flights
- ``bookings``: revenue, channel, customer, route, outlier and cohort reports
- ``quality``: key, required-column, duplicate, calendar and quarantine audits
- ``loads``: CSV delivery loads, upserts, customer history, running totals, delivery reports
- ``export``: CSV export with a checked round trip
- ``customers``, ``segments``: masked view, identity clusters, behavioural segments
- ``network``: route hops, PageRank, connectivity
- ``models``, ``forecast``: schedule-only models and the route demand forecast

Every module also offers ``run_*`` functions taking ``(spark, tables_folder)``
that read the star-schema tables of a folder and run one report over them.
"""
