"""starforge: a PySpark library for building a tested retail star schema.

Raw file drops become staged views, type-2 history snapshots, an incrementally
loaded order fact, conformed dimensions, reports and data-quality audits. Every
step is a DataFrame transformation planned by Catalyst; state between build runs
lives in Parquet folders under the session's checkpoint directory.
"""

__all__ = ["session"]
