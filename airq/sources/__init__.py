"""Reading inputs, writing tables and keeping the catalog current."""
