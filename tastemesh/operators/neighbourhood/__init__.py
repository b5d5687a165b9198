"""User-based and item-based collaborative filtering with Pearson weights."""
