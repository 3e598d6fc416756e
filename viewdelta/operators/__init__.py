"""Generic DataFrame operators for incremental join refresh."""
