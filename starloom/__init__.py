"""Build and check a dimensional warehouse for a marketplace with Spark.

The library turns raw, all-text operational extracts (customers, orders,
order lines, payments, reviews, products, sellers, geocodes) into a star
schema: a Type 2 customer address dimension with stable surrogate keys,
Type 1 product and seller dimensions, a review dimension, a calendar, and
delivery and sales facts.  It also carries the audits that keep that
warehouse honest and the reports and models built on top of it.

Every job is a DataFrame transformation, so Spark plans, partitions and
shuffles the work; I/O stays at the edges (``starloom.sources``).
"""

__version__ = "0.1.0"
