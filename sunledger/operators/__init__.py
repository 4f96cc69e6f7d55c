"""DataFrame transformations that make up the archive pipeline."""
