"""Directory issues, list prices and actual advertisement selling prices."""
