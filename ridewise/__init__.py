"""ridewise: bike-share trip analytics on Spark.

Batch reports, data-quality profiles, sliding-window station statistics,
stream jobs with keyed result tables and a trip-duration model, all written
as DataFrame plans so that Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
