"""Prediction, segmentation and topic models built with Spark ML and DataFrame aggregations.

Models are evaluated on a time-based holdout. Rows are split by age relative to the latest date in
the data, and only the older rows are used for training.
"""
