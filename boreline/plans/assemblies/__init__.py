"""Bottom-hole assembly (BHA) performance."""
