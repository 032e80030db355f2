"""Output sinks for users and downstream systems: Parquet reports and spreadsheets."""
