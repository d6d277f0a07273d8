"""DataFrame -> DataFrame steps of the film analytics."""
