"""Reports over the current tables, for one key or for all keys at once."""
