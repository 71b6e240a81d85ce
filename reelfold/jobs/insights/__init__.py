"""Jobs that summarize the catalog, analyze its credit graph and train models on it."""
