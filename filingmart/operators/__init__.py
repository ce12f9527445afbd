"""DataFrame-to-DataFrame operators over the filing tables."""
