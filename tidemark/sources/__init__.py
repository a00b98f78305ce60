"""Sources: stored tables, topic messages and venue feed recordings."""
