"""Structured Streaming jobs: topic ingest into the lake, dead letters,
de-duplication, windowed counts, keyed current state and the continuous
fact load.  Every query keeps a checkpoint, so a restart resumes from the
last committed micro-batch and never applies one twice."""
