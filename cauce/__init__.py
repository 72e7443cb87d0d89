"""cauce: Spark-native jobs that take raw tabular files to cleaned tables,
statistical profiles, fitted models and evaluation reports.

Every public function takes and returns Spark DataFrames (or MLlib models),
so each step runs distributed and composes with ``DataFrame.transform``.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
