"""loanlens: probability-of-default analytics for consumer-loan exports on Spark.

The package loads loan-marketplace exports, builds the labelled cohort of
matured loans, reports default rates and column profiles, derives and encodes
model features, checks the cohort and the column lists for target leakage, and
trains distributed boosted-tree default models -- all as Spark DataFrame jobs.
"""

__all__ = ["session"]
