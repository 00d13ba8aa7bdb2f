"""Column expressions for JSON documents, timestamps, measures, labels, noise and coordinates."""
