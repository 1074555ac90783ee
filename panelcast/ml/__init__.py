"""Modelling on time-based splits with ``pyspark.ml``: only statistics and model
parameters reach the driver; data stays distributed."""
