"""estately: property-listing analytics on Spark.

Cleans and validates listing tables, derives model features, trains and applies
sale-price and rent models with MLlib, matches search requests against
listings, ingests form submissions and sign-ups without duplicates, and builds
prompts for batch language-model advice through a client the caller supplies.
"""

__version__ = "0.1.0"
