"""Shared corpus utilities: batching, word splitting, hashing, materialization and model fitting."""
