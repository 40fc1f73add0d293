"""recordflow: line-oriented batch jobs on Spark.

Turns raw text, logs and delimited exports into clean tables and reports:
word counts, per-subscriber traffic totals routed by prefix, salary levels
from legacy-encoded job postings, paired-line records, days-to-repair
rankings and folder-tree inventories.  Every job is a lazy DataFrame plan
built from Spark's own expressions.
"""
