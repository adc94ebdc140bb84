"""Writers, catalog tables, upsertable tables and shared scratch space."""
