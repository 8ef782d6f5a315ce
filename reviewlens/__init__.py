"""Product-review analytics on Spark.

Cleans a review fact table and a product catalogue, ranks products, brands and
reviewers, correlates review-level features, segments products, and mines
catalogue and review text. Every operator is a DataFrame-to-DataFrame function;
the jobs in :mod:`reviewlens.plans` wire them to stored tables.
"""

__all__ = ["schemas"]
