"""Column expressions. None of them runs a job, so all work on streams as well as tables."""
