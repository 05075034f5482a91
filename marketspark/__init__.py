"""marketspark: Spark analytics for a campus marketplace.

Students sell, lend and barter products and tutoring services.  The package
turns the marketplace's raw tables into catalogue, revenue, ranking, scoring,
sanction, audit and data-quality results, in batch and as streams.
"""

__version__ = "0.1.0"
