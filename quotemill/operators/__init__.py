"""DataFrame-to-DataFrame transformations on price bars and features."""
