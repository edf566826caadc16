"""Structured Streaming jobs over file sources.

Corrections can arrive years late, so the jobs use no watermarks and never drop late data. Each job
stores its checkpoint and output under one directory and resumes from it on restart. Results do not
depend on micro-batch boundaries or arrival order.
"""
