"""Structured Streaming versions of the jobs. None uses a watermark, since submissions can arrive years late."""
