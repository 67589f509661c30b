"""The register of research organisations: its table, its hierarchy and its links to works."""
