"""Raw tables, staging views, seeds and sinks."""
