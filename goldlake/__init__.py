"""goldlake: gold-centred market and macro time-series analytics on Spark.

The library turns landed daily quotes and macro observations into a conformed
market frame, derives indicators (inflation, real rate, yield curve, fund
premium, fund signal, mining cost and margin), loads them incrementally into
typed tables and answers questions about returns, rate regimes and market
events.  Every operator is a DataFrame-to-DataFrame function built from native
Spark column expressions; keyed variants run the same operator over many
series at once.
"""

__version__ = "0.1.0"
