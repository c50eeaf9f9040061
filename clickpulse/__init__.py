"""Clickstream analytics for a web shop, built on Spark DataFrames.

The package loads raw click events (JSON lines landed in hourly batches),
keeps a dated raw archive, publishes traffic and cart reports, and offers
data-quality, activity, sampling, basket and streaming jobs over the same
events.  Every job is a Spark plan: reports are pure ``DataFrame ->
DataFrame`` functions in :mod:`clickpulse.operators`, readers and writers
live in :mod:`clickpulse.sources`, column expressions in
:mod:`clickpulse.functions`, multi-step jobs in :mod:`clickpulse.plans` and
incremental jobs in :mod:`clickpulse.streaming`.  :mod:`clickpulse.jobs`
binds each job to a folder of input tables.
"""

__all__ = ["jobs"]
