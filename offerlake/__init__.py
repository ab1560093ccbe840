"""offerlake: offer-engagement analytics on Spark.

Impression ("print"), click ("tap") and payment ("pay") feeds are refined
through bronze, silver and gold layers into per-user reports and a
per-impression feature table.  Every job is a lazy DataFrame plan built from
Spark's built-in operators, so the same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
