"""The shop's table schemas and the storage layer that reads and writes its tables."""
