"""ratewise: review and star-rating analytics on Spark DataFrames.

The package reads review dumps, product catalogs and stored product pages,
scores every reviewer by how balanced and extensive their rating history is,
re-rates products with those scores as weights, ranks the brands and categories
whose ratings move most, and publishes key-clustered tables for product and
reviewer lookups.

Layout:
    sources/    readers and writers of dumps, text interchange and pages
    functions/  Column expressions shared by the operators
    operators/  table-level transformations (DataFrame in, DataFrame out)
    plans/      whole jobs that read and write locations
    streaming/  Structured Streaming versions of the running aggregates
"""

from ratewise.session import get_session, scratch_dir
from ratewise.sources.tables import read_table

__all__ = ["get_session", "scratch_dir", "read_table"]
