"""Column expressions and scalar helpers for text, keywords, search patterns, timestamps, CSV and HTML."""

from pyspark import cloudpickle

from jobsieve.functions import markup, vectorized

# Only these modules run on executors. Pickle them by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(vectorized)
