"""DataFrame-to-DataFrame operators: labels, cleaning, splits, TF-IDF, models, evaluation."""
