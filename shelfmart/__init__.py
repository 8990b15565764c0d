"""A data mart for crawled product listings, built on PySpark.

Incoming CSV files are cleaned into a zone partitioned by month, modelled as a star schema with two
dimensions and a fact table, loaded into the warehouse and reported on, in batch or streaming mode.
"""

__version__ = "0.1.0"
