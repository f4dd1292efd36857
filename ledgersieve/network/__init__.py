"""Multi-hop graph analyses of payments and account ownership, beyond the scope of a single rule."""
