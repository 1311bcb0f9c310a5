"""Structured Streaming forms of the recurring loads: landing session files,
the daily sessions report with a lateness bound, and customer history as
extract files arrive. Each keeps its progress in a checkpoint folder and
writes idempotently per micro-batch, so a restart (even one that replays
the last batch) neither loses nor double-counts input."""
