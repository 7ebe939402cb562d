"""Credit-risk analytics on Spark.

Turns raw issuer-rating and ESG JSON feeds, market listings, a ticker map and
long-form financial statements into a validated issuer-year modelling table,
then trains, scores and compares classifiers over it.  Every job is a
DataFrame-to-DataFrame function so that Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
