"""Reports on delivery, data loss, late data and inactivity, built from the events, run ledgers and request log."""
