"""Entity resolution and schema matching across codes, names and headers."""
