"""Models trained on data from the store and the crawl."""
