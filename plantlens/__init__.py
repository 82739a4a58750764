"""plantlens: panel analytics for irregularly sampled treatment-plant lab data on Spark.

The library turns raw laboratory sheets of a fleet of wastewater treatment plants into
cleaned daily series, profiles their seasonal treatment performance, builds lag and
horizon frames, fits and scores per-plant forecasters and breach alarms, and tests them
against trivial baselines with bootstrap intervals. Every operator is a Spark DataFrame
transformation keyed by ``plant_id``; nothing loops over plants on the driver.
"""

__all__ = ["settings"]
