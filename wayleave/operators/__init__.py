"""Generic distributed DataFrame transformations that are independent of the registry."""
