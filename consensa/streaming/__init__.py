"""Structured Streaming jobs.

No job sets a watermark. Hospital rows can arrive years late and must still be counted, so late data is never dropped
and state is never evicted. Each job resumes from its checkpoint directory without losing or duplicating rows.
"""
