"""reelstats: movie-ratings analytics on Apache Spark.

Loads delimited ratings, user profiles and a movie catalogue, validates and
de-duplicates them, and answers the classic questions (best-rated movies of a
user cohort, the fans of a movie) plus reports, sketches and streaming jobs,
all as lazy DataFrame plans that Spark optimises and distributes.
"""

__version__ = "0.1.0"
