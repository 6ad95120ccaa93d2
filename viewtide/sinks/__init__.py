"""Writers for messages, rejects and archives."""
