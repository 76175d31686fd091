"""Fleet telemetry pipeline on Spark.

Vehicles report register, position-update and deregister events; operating periods are
time windows that relate to vehicles by time only. This package lands the raw event feed,
checks it, and models it into an operating-period dimension, a vehicle-event fact, a vehicle
dimension and a mart of how far each vehicle moved in each period. Every building block is
a DataFrame function, so it also works on other tables with the same shape.
"""

__all__ = ["session"]
