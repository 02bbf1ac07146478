"""The claims star schema: dimensional model, transformations that conform raw rows to it, and storage."""
