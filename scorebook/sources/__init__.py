"""Table specs, readers for the mart and staged tables, and the mart store."""
