"""Retail price-listing analytics on Spark.

Listings scraped from shops arrive as seller files, a message log and stored
pages.  The package turns them into a cleaned staging table, a star schema,
data-quality results and report queries.  Every operator is a plain function
over Spark Columns or DataFrames, so batch and streaming jobs share one logic.
"""

__version__ = "0.1.0"
