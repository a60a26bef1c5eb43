"""Feed schemas, landed tables, raw JSON documents and the built-table store."""
