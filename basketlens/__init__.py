"""basketlens: e-commerce clickstream conversion analytics on Spark.

From a log of view, cart and purchase events the package prepares a clean event
table and computes conversion funnels, cart abandonment and the revenue at stake,
brand and price breakdowns, buyer recurrence, repurchase timing, hourly purchase
intensity, decision speed and revenue concentration.  Every analysis is a lazy
``DataFrame -> DataFrame`` operator built from Spark's own functions, so the same
code runs on a sample or on a whole month of events across a cluster.
"""

__version__ = "0.1.0"
