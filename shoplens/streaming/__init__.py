"""Structured Streaming jobs over landing folders.

Each job reads a landing table as a file stream (files in arrival order), removes
re-sent rows with a streaming de-duplication on the table's id -- the state store keeps
every id seen, so a copy is dropped however late it lands -- and writes through a
checkpointed sink. Stopping a job at any point and starting it again with the same
checkpoint resumes after the last committed batch: no row is lost or counted twice.
"""
