"""Reading and writing policy tables and broker upload files."""
