"""cuvee: wine retail data jobs on Spark.

Turns stored shop pages, catalog API payloads and review payloads into clean,
comparable product tables. Every job is a DataFrame transformation; the
subpackages are:

- ``sources``: table scans, payload readers and sinks (files, JDBC, quarantine).
- ``functions``: column expressions (Python-compatible text rules, ASCII folding,
  similarity scoring).
- ``operators``: page extraction, JSON flattening, cleaning, blend parsing,
  dictionary matching, listing analytics.
- ``plans``: end-to-end jobs that read a folder of tables and return results.
- ``streaming``: the same jobs on Structured Streaming with checkpoints.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
