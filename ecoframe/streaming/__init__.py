"""Incremental jobs over files that land continuously."""
