"""friendmesh: friendship-graph analytics as composable Spark DataFrame jobs.

The library reads raw adjacency exports (``user<TAB>f1,f2,...`` lines) and
comma-separated profile exports, validates them, and answers the questions a
social-graph team asks of them: whom to recommend as a friend, which friends
two users share, how old a user's friends are, and how clean the exports are.

Every operator is a function from DataFrames to DataFrames built from Spark
built-ins, so Catalyst plans, prunes and distributes the work.  The caller
owns the ``SparkSession``.
"""

__version__ = "0.1.0"
