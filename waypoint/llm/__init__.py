"""Training-data operators: text scoring, tokenising, packing, near-copies, vector search, audits."""
