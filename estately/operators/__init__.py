"""DataFrame-to-DataFrame operators: cleaning, validation, search, ingestion, models, advice."""
