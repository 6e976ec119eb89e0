"""Loan-book reporting on Apache Spark.

``loanbook.reports`` runs any report over a folder of extracts;
``loanbook.operators`` holds the DataFrame-in, DataFrame-out operators they
use; ``loanbook.plans`` the ingest, dated and model jobs; ``loanbook.streaming``
the Structured Streaming feeds.
"""

__version__ = "0.1.0"
