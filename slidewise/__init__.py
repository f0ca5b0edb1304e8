"""slidewise: windowed analytics on taxi fleet feeds and text-line streams,
as plain DataFrame functions that run in batch and on Structured Streaming.
"""

__version__ = "0.1.0"
