"""Structured Streaming jobs that update tables incrementally as pages arrive.

Pages can arrive hours late and must not be dropped, so no job sets a watermark by default. Each
job is either stateless or keeps state that is much smaller than its input.
"""
