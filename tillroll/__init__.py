"""Invoice data quality, sales analysis and return prediction on Apache Spark."""
