"""dinerlake: a PySpark lakehouse for a food-delivery business.

Raw dated landings (bronze) are cleaned into current-state tables (silver)
and published as a star schema of dimensions and facts (gold), with
analytical reports, data-quality checks and streaming variants on top.
Everything is expressed as DataFrame plans over built-in Spark expressions.
"""

__version__ = "0.1.0"
