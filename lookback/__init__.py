"""Lookback: PySpark operators that join scheduled events to the time series
preceding them and learn from the result.

The first use is flights and airport weather: raw flight records and surface
weather readings are cleaned, the weather is resampled to one imputed reading
per airport and hour, every flight receives the twelve hourly readings before
its departure (origin) and before its arrival (destination), and a random
forest is trained to predict late arrivals.

Subpackages
-----------
functions  Column expressions (token parsing, time arithmetic, seeded draws).
sources    Readers and writers for the raw inputs and the chunked joined table.
operators  DataFrame -> DataFrame steps, one per cleaning, join or model step.
plans      End-to-end jobs composed from the operators, and one function per
           named query taking ``(spark, data_dir)``.
streaming  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
