"""Job storage: scratch tables, journals and tables that persist across runs."""
