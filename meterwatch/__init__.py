"""Spark analytics for electricity-utility inspection monitoring.

The package turns the monthly source exports of a utility (smart-meter anomaly
readings, postpaid and prepaid billing-anomaly lists, field inspections and
customer coordinate masters) into clean month-partitioned facts, and answers the
questions an inspection team asks on them as composable DataFrame operators.

Layout:
    functions/  Column -> Column cleaners (ids, months, categories, coordinates)
    sources/    reading landed tables, writing and publishing facts, catalogue
    operators/  reusable relational building blocks (dedup, latest, nearest month)
    plans/      the facts and the analytics built on them
    streaming/  Structured Streaming versions of the ingest jobs
    jobs        one entry point per report, taking (spark, data_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
