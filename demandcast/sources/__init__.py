"""Schema definitions, readers and table storage."""
