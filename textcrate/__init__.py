"""Spark jobs that turn a raw film-plot corpus and its experiment logs into
labelled text datasets, vocabularies, encoded sequences, fitted classifiers
and evaluation reports.

Every public function maps DataFrames to DataFrames and leaves planning to
Catalyst: filters and projections reach the Parquet scan, aggregates run as
partial plus final, and order-dependent steps use hash keys and bucketed ranks
so that nothing is funnelled through one task or the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
