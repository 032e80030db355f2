"""Jobs that ingest spreadsheets from the shared drive into tables."""
