"""Expressions over single values and rows.

Except for the checksum, which runs in NumPy, these functions take and return Spark SQL strings.
The SQL for a hundred-column table is parsed in one call, whereas building the same expression
from ``Column`` objects takes thousands of JVM calls and several seconds.
"""
