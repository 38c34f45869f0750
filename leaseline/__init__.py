"""leaseline: rental-listing tracking as Spark jobs over captured pages.

``leaseline.plans.jobs`` holds the runnable jobs (session and table folder in,
DataFrame out); ``leaseline.operators`` the DataFrame operators they compose;
``leaseline.sources`` typed reads and versioned writes; ``leaseline.functions``
column expressions, the HTML field parser and the skew-safe ordered scan;
``leaseline.streaming`` the Structured Streaming jobs.
"""

__version__ = "0.1.0"
