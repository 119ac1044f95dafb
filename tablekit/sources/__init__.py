"""Reading and writing: files, relational databases, document stores and brokers."""
