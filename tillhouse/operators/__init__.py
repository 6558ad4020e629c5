"""DataFrame transformations that make up a warehouse load."""
