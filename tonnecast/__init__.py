"""Scalable sales analytics and demand forecasting for monthly time series on Apache Spark."""

__version__ = "0.1.0"
