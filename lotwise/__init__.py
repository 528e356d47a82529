"""Spark-native analytics for second-hand vehicle classified ads.

The package turns stored search and detail pages into a tracked master
listing table, cleans and validates it, loads a normalised warehouse,
enriches it with road distances and sale-day weather, and trains, audits
and serves price and time-to-sell models with Spark MLlib.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
