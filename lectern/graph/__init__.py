"""Build the friend graph from friend requests and analyze its structure."""
