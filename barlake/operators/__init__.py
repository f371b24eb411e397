"""DataFrame -> DataFrame operators of the pipeline, keyed by symbol."""
