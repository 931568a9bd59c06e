"""Workforce analytics on Spark.

Loads, checks and conforms the seven tables of a workforce database
(regions, countries, locations, departments, jobs, employees and job
history) and answers questions about headcount, pay, hiring, reporting
lines and data quality as lazy DataFrame transformations.
"""

__version__ = "0.1.0"
