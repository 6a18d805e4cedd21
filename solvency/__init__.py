"""Spark-native corporate default-risk analytics.

Builds point-in-time statement panels from annual accounts, daily market
prices and bankruptcy filings; derives financial ratios, default labels,
market inputs of the Merton model; splits panels by time, selects variables
and fits, scores and evaluates default models.  Everything is expressed as
``DataFrame -> DataFrame`` operators and Spark jobs so that it scales with
the cluster.
"""

__version__ = "0.1.0"
