"""Reading and writing the landing zone, the lake and raw files; feed and page extraction."""
