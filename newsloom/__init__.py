"""News curation on Apache Spark, from feed ingestion to site publishing and sitemap generation."""

import sys

from pyspark import cloudpickle

from newsloom.settings import Settings

__all__ = ["Settings"]

# Pickle the Python helpers used in tasks by value, so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
