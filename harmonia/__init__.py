"""harmonia: convert PCORnet clinical extracts from many sites into OMOP CDM tables on Spark.

Every step is a DataFrame transformation built from native Spark expressions, with all
partner sites handled in one plan. The main entry points are:

* :class:`harmonia.plans.context.Conversion` - lazily builds crosswalks, concept maps,
  staged events and target tables from a set of source DataFrames;
* :mod:`harmonia.plans.jobs` - the batch jobs that land extracts, build and store
  crosswalks, convert everything and publish the result.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
