"""Text-corpus operators: near-duplicates, licenses, token files, contamination, toxicity and packing."""
