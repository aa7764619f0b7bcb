"""Reports and seismological analyses over incoming reports and the stored catalogue."""
