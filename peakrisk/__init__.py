"""Electricity demand and weather analytics on Apache Spark.

Raw load responses and station archives (Bronze) are transformed into typed, deduplicated time series (Silver) and
daily tables per grid area (Gold). The final output is an explainable daily peak-demand risk score from 0 to 100.
"""

__version__ = "0.1.0"
