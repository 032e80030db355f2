"""Input sources: named tables with declared schemas, and spreadsheets parsed into rows."""
