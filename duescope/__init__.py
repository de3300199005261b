"""duescope: debt-collection reporting on Spark.

Reads the month's allocation, app logins, support tickets, payment exports,
agent notes and dialer exports; cleans their keys and formats; and computes
per-customer features and portfolio reports as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
