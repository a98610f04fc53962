"""tidemark: market time-series and model-operations analytics on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``tidemark.operators``),
readers for the landed tables (``tidemark.sources``), small vectorised statistics
helpers (``tidemark.functions``), ready-made jobs that read a table folder and return
a result (``tidemark.plans``) and Structured Streaming jobs (``tidemark.streaming``).
"""

__all__ = ["session"]
