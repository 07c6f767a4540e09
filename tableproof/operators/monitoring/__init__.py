"""Monitor a table over time for changes, drift and defect hotspots."""
