"""Time series derived from the stored tables.

Functions take DataFrames with one row per key, except for arguments named `history`. Pass
`Store.latest(table)` for current results or `Store.latest(table, known_at)` for point-in-time ones.
"""
