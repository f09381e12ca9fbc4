"""Seller pricing lakehouse on Spark.

Refines marketplace orders, lines, products and reviews into bronze, silver
and gold tables, trains a random-forest price model with MLlib, and scores
seller price requests in batch or as streams.  Every job is a chain of
DataFrame transformations; nothing is collected to the driver except
bounded summaries (a quantile bracket, a run record).
"""

__all__ = ["session"]
