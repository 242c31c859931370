"""Shop collections, sales star schema and reports. The rest of the library does not reference shop tables."""
