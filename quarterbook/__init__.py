"""Spark jobs that turn health-plan operators' quarterly statements into expense tables and reports.

`quarterbook.plans` contains the runnable jobs; the other packages provide their building blocks.
"""

__version__ = "0.2.0"
