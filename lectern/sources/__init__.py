"""Readers and writers for exports, command logs, versioned stores and scratch tables."""
