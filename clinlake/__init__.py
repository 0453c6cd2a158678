"""Clinical-trial operations analytics on Spark.

Lands raw study, site, subject, visit, lab-result and protocol-deviation
feeds with their lineage (Bronze), validates and deduplicates them while
keeping every rejected row in an auditable quarantine (Silver), and reports
on enrolment, visit compliance, site risk and data quality (Gold), all as
DataFrame transformations built from Spark's own functions.
"""

__version__ = "0.1.0"
