"""cairn: feature engineering, clustering and model selection on Spark DataFrames.

Every operator is a function from DataFrame to DataFrame (or a ``fit`` that
returns a small model with ``transform``).  Work is expressed with built-in
Spark SQL expressions wherever possible; NumPy runs only inside tasks for
matrix kernels whose inputs Spark has already partitioned.
"""

__all__ = ["session", "tables"]
