"""sensorcast: Spark-native jobs for 10-minute energy-meter readings.

The library loads raw reading lines into a keyed, replicated store, reshapes
readings into one 144-slot profile per meter and day, labels each day with the
next available day's mean, and trains and scores random-forest and
neural-network forecasters on those labels.  Every step is a DataFrame
transformation, so Catalyst plans it and Spark distributes it.

Sub-packages:

* ``functions``  column expressions (time parsing, value checks, keys, CSV fields)
* ``sources``    table readers and file writers, the keyed reading store
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs over a data folder, one per report
* ``streaming``  the same jobs on a stream of reading lines
"""

__version__ = "0.1.0"
