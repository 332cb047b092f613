"""Models trained on ratings.

Every model that grows with the number of users or movies is a set of DataFrames, trained and
applied with joins and partial aggregations. No single task has to hold all ratings of a very
popular movie, which avoids the skew of a solver that assigns each movie to one block.
"""
