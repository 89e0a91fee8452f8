"""regledger: register dumps to a type 2 version history, on Spark.

The package reads periodic full dumps of a business register (nested XML
records or nine-field CSV snapshots), flattens and types them, works out
which entities were removed, changed or added, and folds each dump into a
slowly changing dimension with validity intervals.  Every operation is a
DataFrame or Column function; I/O lives in :mod:`regledger.sources` and the
multi-load jobs in :mod:`regledger.plans`.
"""

from regledger import schema

__all__ = ["schema"]
