"""Statistical models fitted to the catalogue."""
