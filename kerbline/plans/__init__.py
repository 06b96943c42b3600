"""Jobs that build, validate and publish stored tables."""
