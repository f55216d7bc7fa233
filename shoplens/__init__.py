"""shoplens: shop analytics on Spark.

Sales, customer and engagement analytics, the product performance report, nested
product profiles, table upkeep jobs, data-quality checks, streaming order totals and
reproducible synthetic data, all as DataFrame and Spark SQL jobs.
"""
