"""Journey construction and path-based attribution. A journey is a visitor's touches from one purchase to the next."""
