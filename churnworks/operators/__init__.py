"""DataFrame operators and fitted models, independent of where the data is stored."""
