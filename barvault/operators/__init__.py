"""Generic DataFrame operators with no market-specific logic. Keys and columns are passed by name.

The operators handle two kinds of group. A group of *days* (one stock's current bars) is bounded by
the calendar, so a single task can sort it. A group of *versions* or *duplicates* is unbounded, so
it is always reduced before a shuffle or split across tasks.
"""
