"""pairscore: strongly associated word pairs in large dated corpora, on Spark.

From yearly word-pair counts (raw corpus records, typed exports, or plain
text) the library counts pairs and their words per language and decade,
scores each pair with the log-likelihood ratio G², and keeps the best pairs
of every group. Every step is a DataFrame function built from Spark's own
expressions; see the README for the jobs and how to run them.
"""

__version__ = "0.1.0"
