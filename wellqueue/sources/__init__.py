"""Table readers, writers and schema enforcement."""
