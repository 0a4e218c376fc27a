"""Warehouse plans: staging, serving tables, analyses, check suites and runnable jobs."""
