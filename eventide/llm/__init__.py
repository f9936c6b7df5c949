"""Training-data operators: cleaning, scoring, deduplicating, mixing and encoding text corpora."""
