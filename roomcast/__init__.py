"""roomcast: room-occupancy analytics and 24-hour forecasting on Spark.

The library turns an irregular motion-sensor activation log into a dense
device x hour panel, derives history features from it, trains and scores
occupancy classifiers with Spark MLlib and answers forecast requests. Every
operator takes and returns DataFrames, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
