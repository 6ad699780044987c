"""DataFrame transformations that build and validate the mart."""
