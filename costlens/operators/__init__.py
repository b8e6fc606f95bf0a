"""DataFrame -> DataFrame steps of cost attribution."""
