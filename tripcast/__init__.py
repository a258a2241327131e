"""Feature engineering, boosted-tree training and top-k ranking on Spark.

Takes an entity table and an event log and produces feature tables, a multiclass model and the
most probable classes for each entity. ``tripcast.preset`` configures the pipeline for one task:
predicting the destination country of a new user's first booking on a travel site.
"""

__version__ = "0.1.0"
