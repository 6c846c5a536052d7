"""feedlens: batch and streaming analytics for social-media post, place and user feeds.

The package cleans three JSON record feeds (posts, the place each post was made
from, and the user who made it), joins them on their shared post key and answers
questions about category popularity, top posters, sign-ups and follower counts.
Everything runs as Spark DataFrame, SQL and Structured Streaming plans.
"""

__version__ = "0.1.0"
