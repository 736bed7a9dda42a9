"""Academic-records analytics on Spark.

Messages about students, subjects, enrolments and graded activities arrive
mixed on one topic. This package validates and routes them, lands them in a
raw zone, types and deduplicates them into curated tables, applies the
college's academic rules, and produces the pass-rate, completion, ranking and
grade-distribution reports, all as DataFrame plans that Spark optimises and
distributes. Runnable jobs live in ``campus_analytics.jobs``.
"""

__version__ = "0.1.0"
