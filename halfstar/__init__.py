"""halfstar: explicit-feedback ratings analytics on Spark.

The package turns tables of (user, movie, rating, time) plus a movie catalogue
into clean, enriched rating rows, descriptive aggregates, covered hold-outs and
folds, chained shrunken group-effect models with cross-validated shrinkage, and
a low-rank matrix factorization. Every operator is a DataFrame transformation;
jobs in :mod:`halfstar.plans` read the input tables from a folder and return
their result as a DataFrame.
"""

__version__ = "0.1.0"
