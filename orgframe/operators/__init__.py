"""DataFrame-to-DataFrame operators over feeds and tables."""
