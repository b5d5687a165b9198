"""DataFrame transformation operators."""
