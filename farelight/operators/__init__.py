"""DataFrame-to-DataFrame operators: cleaning, quality, metrics, documents, rollups and reports."""
