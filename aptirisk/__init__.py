"""Aptitude-test accident-risk analytics on Spark.

Turns repeated aptitude-test sittings into per-sitting features, per-person
history, boosted-tree scores, calibrated probabilities and evaluation reports,
all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
