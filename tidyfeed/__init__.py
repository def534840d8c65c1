"""tidyfeed: Spark jobs that prepare market metric series and validate delivered CSV feeds.

Two families of DataFrame-in, DataFrame-out operators:

* series preparation (``operators.readings``, ``operators.scan``, ``operators.gaps``,
  ``operators.periods``): parse raw reading text, keep the current version of every
  observation, fill gaps, and roll series up into yearly and five-year means;
* feed validation (``operators.records``, ``operators.contracts``, ``operators.layout``,
  ``operators.cells``, ``operators.deliveries``): rebuild CSV records from landed lines,
  measure each file's layout, judge it against its feed contract and check every cell.

``plans`` wires the operators into the jobs a data team runs, ``streaming`` holds their
Structured Streaming forms, and ``sources`` reads and writes tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
