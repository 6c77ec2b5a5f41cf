"""Training, applying, evaluating and explaining decision trees.

Examples are rows with ``features`` and, for training, a ``label``. The features are an array of
doubles or, for sparse data, a map from feature index to double in which a missing index means 0.
"""
