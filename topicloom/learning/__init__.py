"""Models trained on labelled calls and previous groupings, using Spark ML."""
