"""workpulse: workforce analytics on Spark.

Daily task reports, check-ins and a staff roster become performance scores,
leaderboards, attendance and utilization figures, lists of missing reports,
searchable staff profiles and outbound message tables.  Every operator is a
lazy ``DataFrame -> DataFrame`` function built from Spark's own operators, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles; nothing collects data on the driver.
"""

__version__ = "0.1.0"
