"""ledgerline: Spark DataFrame operators and jobs for exploring and cleaning tabular data.

Two workloads are built from the operators:

* epidemic time-series analysis over daily case, death and vaccination reports
  (:mod:`ledgerline.plans.epidemic`, :mod:`ledgerline.plans.dashboard`), and
* property-sales cleaning (:mod:`ledgerline.plans.housing`).

Everything is expressed with built-in Spark expressions so Catalyst can prune
columns, push filters into the Parquet scan and keep work inside whole-stage
code generation.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
