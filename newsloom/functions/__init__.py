"""Column expressions for text, timestamps, JSON, vectors and markup."""
