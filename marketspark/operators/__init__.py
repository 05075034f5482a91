"""DataFrame operators over a :class:`~marketspark.sources.Marketplace` bundle."""
