"""Schemas, readers of landed tables, file formats and the paged API source."""
