"""tickerlake: stock-market bar analytics on Spark DataFrames.

The package turns raw quote-feed records, stored bar and company documents,
market-service responses and a small retail source into current tables,
price boards, a warehouse with a versioned customer dimension, data checks
and close-price regression models.

Layout:

* ``sources``    readers for stored tables, the quote feed and service responses
* ``functions``  column expressions (JSON fields, price labels, dates)
* ``operators``  DataFrame-to-DataFrame building blocks (lookups, joins,
                 rankings, boards, upserts, warehouse, checks)
* ``ml``         feature stages and regression models
* ``streaming``  Structured Streaming jobs over the feed
* ``plans``      end-to-end jobs and ready-made reports that take a session
                 and a data folder
"""

__all__ = ["session"]
