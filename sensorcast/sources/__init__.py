"""Table readers, file writers and the keyed reading store."""
