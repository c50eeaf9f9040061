"""Incremental jobs: landed lines consumed as a file stream, exactly once.

Progress lives in a Structured Streaming checkpoint, so a job stopped at
any point resumes after its last committed micro-batch and a restart with
no new files adds nothing.  No job uses an event-time watermark: a batch
scatters its events over months, so a watermark would drop valid lines.
"""
