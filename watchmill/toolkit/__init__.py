"""Domain-independent Spark utilities: session configuration, scratch storage and ranking."""
