"""Landing page harvesting: the crawl frontier, fetch runs and reports on the results log."""
