"""Retail star-schema warehouse on Spark.

Loads sales orders, a JSON review feed and CSV stock feeds into a validated
star schema (four dimensions, three facts) and answers sales, stock and
feedback questions over it.  Every operator is a plain DataFrame function
built from Spark's own expressions, so the same code runs on a laptop or a
cluster.
"""

__version__ = "0.1.0"
