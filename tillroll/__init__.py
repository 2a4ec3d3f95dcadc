"""tillroll: sales analytics over shop invoice lines, as Spark DataFrame jobs.

Read invoice lines (``tillroll.sources``), clean them once
(``tillroll.operators.cleaning``), and compute product, period, segment
and invoice results (``tillroll.operators``).  ``tillroll.plans`` holds the
whole-report and merge jobs, ``tillroll.streaming`` the jobs that keep
results current while files arrive.
"""

__version__ = "0.1.0"
