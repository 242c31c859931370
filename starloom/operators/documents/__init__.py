"""Convert schemaless documents to typed tables: schema inference, column naming and child tables."""
