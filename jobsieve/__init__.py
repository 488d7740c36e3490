"""Build and analyse a deduplicated jobs table from crawled job-board pages with Apache Spark."""

__version__ = "0.2.0"
