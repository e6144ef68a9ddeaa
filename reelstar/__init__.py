"""reelstar: a Spark-native star-schema warehouse for film catalogue data.

Loads the six film inputs under their error policies, builds five dimensions
and a fact table, and answers the dashboard reports, audits and diagnostics
with built-in DataFrame operations.
"""

__version__ = "0.1.0"
