"""Models fitted to hourly counts, used to validate the published counts."""
