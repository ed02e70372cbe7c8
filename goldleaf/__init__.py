"""goldleaf: a medallion (bronze / silver / gold) sales analytics engine on PySpark.

Raw relational extracts land as Parquet.  goldleaf loads them into bronze tables
unchanged, cleanses and deduplicates them into silver, builds gold aggregates and
dashboard datasets, and runs data-quality checks and cross-layer reconciliation as
distributed DataFrame jobs whose results decide whether each layer is promoted.

Every operator is a function from DataFrames to a DataFrame; only the table sinks and
the pipeline runner trigger Spark actions.
"""

__version__ = "0.1.0"
