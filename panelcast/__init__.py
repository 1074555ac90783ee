"""panelcast: entity x period panel analytics and forecasting on Spark.

The library lands raw feeds of a season-based sports panel, cleans and links
them across id systems and names, rolls events up to seasons, derives lagged
features and a discounted forward-looking label, profiles the results, and
trains, compares and ranks regression models on time-based splits.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes filters down to the scans.
"""

__version__ = "0.1.0"
