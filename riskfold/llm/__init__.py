"""Training-data preparation: scoring, deduplicating, mixing, packing and archiving documents.

Each module holds one operator with its own general interface; ``jobs`` holds the
ready-made jobs over a folder of tables.
"""
