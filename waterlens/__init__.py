"""waterlens: Spark-native analytics for water-monitoring feeds.

The package turns the landed records of the water-monitoring APIs (groundwater
levels, river flow, water temperature, laboratory analyses, low-flow surveys,
biological indices, withdrawals), their code lists and polygon layers into
bronze and silver tables, and answers time-series, spatial, graph and
data-quality questions over them with DataFrames, Spark SQL and Structured
Streaming.
"""

__all__ = ["session"]
