"""Ad hoc extracts and counts for analysts."""
