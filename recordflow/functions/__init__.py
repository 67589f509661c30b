"""Native column expressions that run in the JVM and tolerate null or malformed values."""
