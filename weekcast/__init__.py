"""Repeat-purchase forecasting on Spark.

Leakage-safe weekly features, point-in-time scoring inputs, time-ordered
validation, boosted-tree models and prediction tables for panels of
customer x SKU x week rows, as DataFrame and MLlib jobs.
"""
