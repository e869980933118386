"""Structured Streaming jobs for the live feed and the workbook drop folder.

Lines may arrive months late and be redelivered weeks later, and results must not depend on arrival order. That rules
out watermarks, which drop late data, and without them Spark's state store would grow unbounded. These jobs keep their
state in stored tables instead, and each micro-batch commits its output atomically with the IDs it has processed.
"""
