"""DataFrame -> DataFrame steps of the pipelines."""
