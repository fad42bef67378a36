"""Fleetwake: Spark jobs that turn a transit fleet's GPS pings into clean tables, reports and forecasts."""

__version__ = "0.1.0"
