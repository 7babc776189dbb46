"""Six classifiers with a common interface, plus hyperparameter search and stacking."""
