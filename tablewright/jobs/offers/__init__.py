"""Jobs over supplier offers for parts, a lookup table queried by clients."""
