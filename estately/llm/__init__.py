"""Training-corpus preparation: duplicates, leaks, secrets, quality, mixing, tokens and archives."""
