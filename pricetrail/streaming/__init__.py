"""Structured Streaming jobs that incrementally update tables as files arrive.

No job uses a watermark: observations arrive days late, corrections go back months, and none may be
dropped. State is therefore kept on disk, either in RocksDB or in the job's target table. Results
don't depend on arrival order, batch sizes or restarts.
"""
