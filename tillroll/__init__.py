"""tillroll: point-of-sale receipt analytics on Apache Spark.

Sales reports, market-basket mining and a shop-by-product recommender over
receipt lines and a product catalog, written as DataFrame functions that
Catalyst plans and Spark runs at cluster scale.
"""

__version__ = "0.1.0"
