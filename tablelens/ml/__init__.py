"""Feature engineering, models, hyperparameter search and metrics for DataFrames with a ``features`` array."""
