"""contrail: airline operations analytics on Apache Spark.

The package turns an airline star schema (flights, bookings, airports, aircraft,
customers, dates and times) into delay, punctuality, revenue and data-quality
reports.  Every report is a plain function from DataFrames to a DataFrame, so it
composes with the rest of a Spark job and lets Catalyst plan the whole thing.

Layout:

- ``contrail.schema``     fixed Spark schemas and declared keys of the eight tables
- ``contrail.sources``    table folders, CSV deliveries, CSV export and the table store
- ``contrail.functions``  column expressions shared by the reports
- ``contrail.operators``  join and aggregation building blocks that stay safe under skew
- ``contrail.plans``      the reports and pipelines themselves
- ``contrail.streaming``  the continuously maintained variants
"""

__version__ = "0.1.0"
