"""Forum comment reports: daily acronym usage, and Hardware topic activity by day part."""
