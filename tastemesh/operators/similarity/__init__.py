"""Jaccard similarity between sets: businesses by their raters, users by their businesses."""
