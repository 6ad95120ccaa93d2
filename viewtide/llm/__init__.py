"""Training-data jobs over document, page and embedding tables."""
