"""Machine learning on order data: prediction, segmentation, recommendations and anomaly scoring.

Predictive jobs take a `cutoff` and first filter out orders on or after that date, so they can be
backtested against actual outcomes without data leakage.
"""
