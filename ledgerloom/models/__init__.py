"""Jobs that train models on historical data using Spark aggregations or MLlib."""
