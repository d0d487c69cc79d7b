"""The jobs: one function of (spark, data folder) per job, grouped by theme; reference SQL
for many of them lives in ``sql/``."""
