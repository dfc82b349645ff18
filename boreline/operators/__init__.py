"""DataFrame transformations: the core drilling operators and the skew-resistant utilities they build on."""
