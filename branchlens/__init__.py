"""Review analytics for banks with many branches, built on Spark DataFrames.

The library turns saved map-site pages and collected review tables into a
cleaned, staged and modelled star schema: branch and review extraction,
deduplication, address enrichment, relative-date normalisation, lexicon
sentiment, LDA topics, warehouse dimensions and data-quality reports.

Layout:

* ``sources``   -- reading input tables, CSV/JSON files and the layered table store
* ``functions`` -- Column-expression building blocks and the small HTML helper
* ``operators`` -- DataFrame-to-DataFrame operators (extract, clean, text, topics,
  warehouse, quality, reports, sketches)
* ``plans``     -- named queries over a data folder and the end-to-end jobs
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

from branchlens.session import DEFAULT_RUN_TS, get_spark

__all__ = ["DEFAULT_RUN_TS", "get_spark"]
