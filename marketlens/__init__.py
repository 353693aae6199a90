"""marketlens: marketplace analytics on Spark.

Raw order, line, payment, review, product, seller, buyer and zip-point tables
are shaped into a star schema (dimensions and facts), reporting marts and
dashboard measures, with data-quality checks and table utilities that work on
any DataFrame. Every operator is a function from DataFrames to a DataFrame,
built from Spark's own DataFrame functions so that Catalyst can prune, push
down and plan the whole job.
"""

__version__ = "0.1.0"
