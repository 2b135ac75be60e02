"""Spend audits on Spark: turn publishers' yearly files into a ranked review queue with explanations."""
