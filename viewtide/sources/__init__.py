"""Readers for the tracking topic, replay dumps, the archive and the
product-location file, in batch and streaming form."""
