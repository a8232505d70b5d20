"""Jobs that modify a store or write files. Each store update runs in a single transaction."""
