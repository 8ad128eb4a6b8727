"""fledge: early judgement of new retail products on Spark.

From point-of-sale movement and waste adjustments the library finds recently
launched items, rolls their sales up by week, labels each category's top
sellers, pivots their first selling weeks into a feature table, trains and
evaluates a class-weighted random forest, and validates and scores requests
in batch or as a stream.  Every step is a lazy DataFrame plan.
"""

__version__ = "0.1.0"
