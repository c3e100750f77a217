"""meterflow: Spark jobs for keyed daily meter readings.

The package loads a register of properties whose key field may pack several
codes, audits it, plans and fetches daily readings from a metering web service
on executors, turns the raw answers into readings while setting failures aside,
appends only new rows to the reading fact, and reports readings per property
and per energy type.  Every operator takes and returns DataFrames, so Catalyst
plans the whole job.
"""

from meterflow import schemas

__all__ = ["schemas"]
