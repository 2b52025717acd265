"""Sales contracts and the performance obligations derived from them."""
