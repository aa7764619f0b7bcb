"""Column expressions for dates, keys, JSON parsing, map projection and spherical geometry."""
