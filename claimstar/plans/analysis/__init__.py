"""Reports and models for claims, covers, payments and the parties involved."""
