"""Runnable jobs: each takes ``(spark, source_dir)``, reads the raw tables of
that folder, runs its plan and returns the result (published jobs return the
table as written)."""
