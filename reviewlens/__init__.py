"""Sentiment analysis of product reviews on Spark.

Landed review rows or raw review files go in; cleaned text, stratified
splits, TF-IDF features, logistic regression models, hold-out metrics, ROC
curves, influential terms and scored reviews (batch or streaming) come out,
all as DataFrames.
"""

__version__ = "0.1.0"
