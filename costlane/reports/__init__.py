"""Read-only reports on the package feed, the stored tables and the cost mart."""
