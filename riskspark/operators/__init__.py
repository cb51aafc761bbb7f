"""DataFrame transformations, estimators and their fitted models."""
