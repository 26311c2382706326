"""Estimators. Spark aggregates the data to sufficient statistics, so only small results are collected to the driver."""
