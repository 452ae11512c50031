"""Generic DataFrame operators for dimensional warehousing."""
