"""Training-data preparation: operators that turn crawled pages, texts,
embeddings and conversations into clean, deduplicated, mixed and packed
training input. ``jobs`` applies each operator to its whole table.
"""
