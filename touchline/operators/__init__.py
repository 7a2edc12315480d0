"""DataFrame-to-DataFrame operators. They take no paths and write no result tables."""
