"""fieldstats: crop-yield analytics on Spark.

Ingests field observations from landed files, CSV uploads and a JSON message
topic; cleans and de-duplicates them; runs the fixed yield reports and the
dashboard's exploratory statistics; and trains, evaluates and applies a
random-forest yield model to tables and streams.
"""

__version__ = "0.1.0"
