"""DataFrame-to-DataFrame operators: the per-account model and the metrics built on it."""
