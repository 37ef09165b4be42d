"""Reading and writing: table readers, upload parsers, keyed tables, CSV export, landing."""
